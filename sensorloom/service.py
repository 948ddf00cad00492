"""The end-to-end service, run as a single batch job or as independent streaming flows.

Data flow:

    four feeds ----------> all_sensors --+--> stats
                                         +--> user_ids
                                         +--> monitors (streaming only)
    linear_acceleration -> linear_acceleration_rounded
"""

import logging
import time
from collections.abc import Collection, Iterable, Mapping
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sensorloom.config import ConfigError, ServiceConfig
from sensorloom.functions.times import utc_day
from sensorloom.operators import messages
from sensorloom.operators.counters import stats_records
from sensorloom.operators.display import round_readings
from sensorloom.operators.feeds import consolidate, with_default_session
from sensorloom.operators.roster import build_roster_snapshots
from sensorloom.schemas import (
    ARRIVAL_ORDER,
    DEAD_LETTERS,
    FEED,
    INPUT_SCHEMAS,
    OUTPUT_SCHEMAS,
    READINGS,
)
from sensorloom.session import run_concurrently
from sensorloom.sources import files, kafka
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.inputs import validate_feed
from sensorloom.sources.models import load_model
from sensorloom.sources.registry import Registry
from sensorloom.sources.tables import AppendTable, empty_frame, save
from sensorloom.streaming import outputs
from sensorloom.streaming.flows import Flow, catch_up
from sensorloom.streaming.intake import MessageTables, DedupPrefilter
from sensorloom.streaming.watermarks import LateRowFilter

log = logging.getLogger(__name__)

_ROUNDED = "linear_acceleration_rounded"

# Each output's message encoder and the columns that order its messages within a key.
_WIRE_FORMATS = {
    "all_sensors": (messages.encode_readings, ARRIVAL_ORDER),
    _ROUNDED: (messages.encode_rounded, ("arrival_ms", "seq")),
    "stats": (messages.encode_stats, ARRIVAL_ORDER),
    "user_ids": (messages.encode_rosters, ("roster_size",)),
}
# The late-row filter upstream of each watermarked monitor. Motion lateness is evaluated per feed.
_LATE_FILTER_BY_FLOW = {
    "clean_readings": "late_readings",
    "closed_bursts": "late_readings",
    "feed_rates": "late_readings",
    "motion_pairs": "late_motion",
    "motion_windows": "late_motion",
}
# Flows that other flows read from, in dependency order.
_UPSTREAM_FLOWS = (
    "feed_topics",
    "all_sensors",
    "shared_topic",
    "late_readings",
    "late_motion",
)


def rebuild(spark: SparkSession, config: ServiceConfig) -> dict[str, DataFrame]:
    """Write a new version of all four outputs from the stored feeds, and return them by name."""
    if any(map(kafka.is_topic, config.datasets)):
        raise ConfigError(
            "a rebuild works on files; only the live service uses Kafka topics"
        )
    for feed in config.feeds.values():
        validate_feed(spark, feed)
    feed_dfs = {sensor: feed.read(spark, FEED) for sensor, feed in config.feeds.items()}
    targets = config.outputs

    readings_df = save(consolidate(feed_dfs), targets["all_sensors"], ["sensor"])
    linear_accel_df = with_default_session(feed_dfs["linear_acceleration"])
    write_tasks = {
        _ROUNDED: lambda: save(round_readings(linear_accel_df), targets[_ROUNDED]),
        "stats": lambda: save(
            stats_records(readings_df, config.gap_ms, config.zone), targets["stats"]
        ),
        "user_ids": lambda: save(
            build_roster_snapshots(readings_df), targets["user_ids"]
        ),
    }
    output_dfs = run_concurrently(spark, list(write_tasks.values()))
    return {
        "all_sensors": readings_df,
        **dict(zip(write_tasks, output_dfs, strict=True)),
    }


def compute_control_totals(output_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a row count and a content-based control total per output and UTC day."""
    measures = {
        "all_sensors": ("arrival_ms", F.array_size("vals")),
        _ROUNDED: ("arrival_ms", F.length(F.array_join("formatted", ""))),
        "stats": ("arrival_ms", F.col("record_count")),
        "user_ids": ("time_ms", F.array_size("ids")),
    }
    measure_dfs = (
        output_dfs[name]
        .select(F.lit(name), utc_day(time_col), measure)
        .toDF("dataset", "day", "amount")
        for name, (time_col, measure) in measures.items()
    )
    return (
        reduce(DataFrame.unionByName, measure_dfs)
        .groupBy("dataset", "day")
        .agg(F.count("*").alias("n_rows"), F.zeroifnull(F.sum("amount")).alias("total"))
    )


class LiveService:
    """Runs one streaming query per output, each checkpointed and stoppable independently.

    File sinks are exactly-once and Kafka sinks are at-least-once. Upstream flows are added as the
    configuration requires, and store rejected records under `state_dir`:

    feed_topics, shared_topic: decode the feed topics and the all_sensors topic, once per message.
        Malformed messages go to `dead_letters` and can be retried with `redrive`.
    late_readings, late_motion: quarantine rows that arrive too late for watermarked monitors.
    unencodable: a directory (not a flow) for rows whose null values cannot be encoded for Kafka.
    """

    def __init__(self, spark: SparkSession, config: ServiceConfig):
        if not config.state_dir:
            raise ConfigError(
                "the live service needs a state_dir that outlasts its restarts"
            )
        self._spark, self._config = spark, config
        self._state = Dataset(config.state_dir)
        sources = {
            "feed_topics": config.feeds,
            "shared_topic": {"all_sensors": config.outputs["all_sensors"]},
        }
        self._topics = {
            flow_name: topics
            for flow_name, datasets in sources.items()
            if (
                topics := {
                    name: ds for name, ds in datasets.items() if kafka.is_topic(ds)
                }
            )
        }

    @property
    def names(self) -> list[str]:
        """Names of the flows required by the configuration."""
        monitors = self._config.monitors
        late_filters = dict.fromkeys(
            filter_name
            for name, filter_name in _LATE_FILTER_BY_FLOW.items()
            if name in monitors
        )
        return [*OUTPUT_SCHEMAS, *monitors, *self._topics, *late_filters]

    def start(self, name: str, interval: str) -> StreamingQuery:
        """Start or resume one flow with the given trigger `interval`, such as '5 seconds'."""
        return self.flow(name).start(
            (self._state / "checkpoints" / name).location, interval
        )

    def serve(
        self, interval: str, names: Collection[str] = (), poll_interval_s: float = 30
    ) -> None:
        """Run the named flows (all by default) until each has been stopped.

        A failed flow is logged and restarted at the next poll while the others keep running.
        """
        queries = {name: self.start(name, interval) for name in names or self.names}
        while any(query.isActive or query.exception() for query in queries.values()):
            time.sleep(poll_interval_s)
            for name, query in queries.items():
                if not query.isActive and query.exception():
                    log.error(
                        "resuming the flow %s, which failed: %s",
                        name,
                        query.exception(),
                    )
                    queries[name] = self.start(name, interval)

    def catch_up(
        self, names: Collection[str] = (), deliveries: Iterable[None] = (None,)
    ) -> None:
        """Process the currently available input with the named flows (all by default), then stop.

        During a replay, the flows stop and resume for each item in `deliveries`. Handlers are
        reused across these restarts, so the roster does not have to recount its members.
        """
        flows = {name: self.flow(name) for name in names or self.names}
        upstream_stages = [
            {name: flows.pop(name)} for name in _UPSTREAM_FLOWS if name in flows
        ]
        for _ in deliveries:
            for stage in (*upstream_stages, flows):
                catch_up(stage, self._state / "checkpoints")

    def read(self, name: str) -> DataFrame:
        """Read the output that a flow has written so far."""
        return self.flow(name).read(self._spark)

    def dead_letters(self) -> DataFrame:
        """Return the undecodable messages from all topics, with their raw bytes and status."""
        dead_letter_dfs = (
            self._messages(name).dead_letters(self._spark) for name in self._topics
        )
        return reduce(
            DataFrame.unionByName,
            dead_letter_dfs,
            empty_frame(self._spark, DEAD_LETTERS),
        )

    def redrive(self) -> int:
        """Retry dead letters with the current registry. Recovered messages continue downstream."""
        registry = self._config.registry
        return sum(
            self._messages(name).redrive(self._spark, registry) for name in self._topics
        )

    def flow(self, name: str) -> Flow:
        """Build the flow called `name`, which must be one of `names`."""
        if name not in self.names:
            raise ConfigError(f"the flows are: {', '.join(self.names)}")
        config, state = self._config, self._state
        match name:
            case "all_sensors":
                return self._forward(
                    self._feeds(config.feeds), name, "vals", ["sensor"]
                )
            case "linear_acceleration_rounded":
                rounded_df = round_readings(self._feeds(["linear_acceleration"]))
                return self._forward(rounded_df, name, "formatted", [])
            case "stats":
                flow_args = (
                    self._merged_readings(),
                    self._sink(name),
                    state / "counters",
                )
                changelog_df = self._changelog("state_changelog")
                return outputs.stats(
                    *flow_args, changelog_df, config.gap_ms, config.zone
                )
            case "user_ids":
                flow_args = self._merged_readings(), self._sink(name), state / "members"
                return outputs.user_ids(*flow_args, self._changelog("roster_changelog"))
            case "feed_topics" | "shared_topic":
                topics = self._topics[name].items()
                streams = (
                    kafka.read_messages(self._spark, topic, feed)
                    for feed, topic in topics
                )
                raw_df = reduce(DataFrame.unionByName, streams)
                return outputs.build_decoded_readings_flow(
                    raw_df, config.registry, state / name
                )
            case "late_readings" | "late_motion":
                return self._gate(name).flow
        return self._monitor(name)

    def _monitor(self, name: str) -> Flow:
        readings_df = (
            self._gate(_LATE_FILTER_BY_FLOW[name]).on_time
            if name in _LATE_FILTER_BY_FLOW
            else self._all_sensors()
        )
        target = self._config.monitors[name]
        gap_ms = self._config.gap_ms
        disorder_ms = self._config.disorder_ms
        accel_df, gyro_df, linear_accel_df = (
            readings_df.filter(F.col("sensor") == sensor)
            for sensor in ("accelerometer", "gyroscope", "linear_acceleration")
        )
        builders = {
            "activities": lambda: outputs.activities(
                accel_df, target, self._state / "samples", self._model()
            ),
            "clean_readings": lambda: outputs.clean_readings(
                readings_df, target, disorder_ms
            ),
            "closed_bursts": lambda: outputs.closed_bursts(
                readings_df, target, gap_ms, disorder_ms
            ),
            "feed_rates": lambda: outputs.feed_rates(readings_df, target, disorder_ms),
            "first_seen": lambda: outputs.first_seen(readings_df, target),
            "latest_stats": lambda: outputs.latest_stats(
                readings_df, target, self._changelog("state_changelog"), gap_ms
            ),
            "mistimed_readings": lambda: outputs.mistimed_readings(
                linear_accel_df, target
            ),
            "motion_pairs": lambda: outputs.motion_pairs(
                accel_df, gyro_df, target, disorder_ms
            ),
            "motion_windows": lambda: outputs.motion_windows(
                linear_accel_df, target, disorder_ms
            ),
        }
        return builders[name]()

    def _changelog(self, name: str) -> DataFrame | None:
        dataset = getattr(self._config, name)
        return (
            None if dataset is None else dataset.read(self._spark, INPUT_SCHEMAS[name])
        )

    def _model(self) -> PipelineModel:
        model = load_model(self._spark, Dataset(self._config.model_dir))
        if model is None:
            raise ConfigError(f"there is no saved model in {self._config.model_dir}")
        return model

    def _feeds(self, sensors: Iterable[str]) -> DataFrame:
        def read_feed_stream(sensor: str) -> DataFrame:
            feed = self._config.feeds[sensor]
            if not kafka.is_topic(feed):
                return feed.read_stream(self._spark, FEED)
            return (
                self._decoded("feed_topics")
                .filter(F.col("sensor") == sensor)
                .drop("sensor")
            )

        return consolidate({sensor: read_feed_stream(sensor) for sensor in sensors})

    def _messages(self, flow_name: str) -> MessageTables:
        return MessageTables(self._state / flow_name)

    def _decoded(self, flow_name: str) -> DataFrame:
        return messages.to_readings(self._messages(flow_name).typed.stream(self._spark))

    def _gate(self, name: str) -> LateRowFilter:
        state_dataset = self._state / name
        per_feed = name == "late_motion"
        if (
            name == _LATE_FILTER_BY_FLOW["clean_readings"]
            and "clean_readings" in self._config.monitors
        ):
            return DedupPrefilter(
                self._all_sensors(), state_dataset, self._config.disorder_ms
            )
        return LateRowFilter(
            self._all_sensors(), state_dataset, self._config.disorder_ms, per_feed
        )

    def _merged_readings(self) -> DataFrame:
        """All that all_sensors holds. As a topic, that includes what other producers send."""
        is_shared = "shared_topic" in self._topics
        return self._decoded("shared_topic") if is_shared else self._all_sensors()

    def _all_sensors(self) -> DataFrame:
        dataset = self._config.outputs["all_sensors"]
        if kafka.is_topic(dataset):
            # Read the feeds directly: forwarded messages lose their sensor and arrival time.
            return self._feeds(self._config.feeds)
        # Create the sink's metadata directory so a reader that starts first skips uncommitted files.
        files.make_dirs(self._spark, (dataset / "_spark_metadata").location)
        return dataset.read_stream(self._spark, StructType([*FEED, READINGS["sensor"]]))

    def _forward(
        self, df: DataFrame, name: str, values_col: str, partition_by: list[str]
    ) -> Flow:
        target = self._config.outputs[name]
        if not kafka.is_topic(target):
            return Flow.to_files(df, target, partition_by)
        topic_sink = self._sink(name)
        is_encodable = messages.is_encodable(values_col)
        rejects_table = AppendTable(self._state / "unencodable" / name, df.schema)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            rejects_table.append(batch_df.filter(~is_encodable), batch_id)
            topic_sink.append(batch_df.filter(is_encodable), batch_id)

        return Flow.to_handler(df, write_batch, topic_sink.read)

    def _sink(self, name: str) -> outputs.Sink:
        target = self._config.outputs[name]
        if not kafka.is_topic(target):
            return AppendTable(target, OUTPUT_SCHEMAS[name])
        encode, order_cols = _WIRE_FORMATS[name]
        registry = Registry.read(self._spark, self._config.registry)
        return kafka.TopicSink(target, partial(encode, registry=registry), order_cols)
