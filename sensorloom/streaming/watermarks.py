"""Event-time watermarks for epoch-millisecond columns, and a filter for late rows."""

import logging
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorloom.functions.times import DAY_MS
from sensorloom.operators.feeds import is_known_sensor
from sensorloom.schemas import READINGS, SENSORS
from sensorloom.session import run_concurrently
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.tables import AppendTable, KeyedTable
from sensorloom.streaming.flows import Flow

log = logging.getLogger(__name__)

# Spark's initial watermark is the epoch. Event time is shifted forward by over five thousand
# years so that rows from 1970 or earlier are not immediately treated as late.
_SHIFT_MS = 2_000_000 * DAY_MS
_CLOCK_RANGE_MS = _SHIFT_MS // 2


def milliseconds(duration_ms: int) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration_ms} milliseconds"


def with_event_time(
    df: DataFrame, name: str, epoch_ms_col: str, delay_ms: int, step_ms: int = 1
) -> DataFrame:
    """Add the event-time column `name`, with a watermark that accepts rows up to `delay_ms` late.

    Windows that start every `step_ms` on this column stay aligned in unshifted time. Spark treats a
    row equal to the watermark as late, hence the extra millisecond.
    """
    timestamped = df.withColumn(
        name, F.timestamp_millis(F.col(epoch_ms_col) + _aligned_shift_ms(step_ms))
    )
    return timestamped.withWatermark(name, milliseconds(delay_ms + 1))


def window_start_ms(step_ms: int) -> Column:
    """Return the start of the window column in unshifted epoch milliseconds."""
    return F.unix_millis("window.start") - _aligned_shift_ms(step_ms)


class LateRowFilter:
    """Separates late readings from a stream so that watermarked flows never drop any.

    A row is late if its arrival time is more than `disorder_ms` behind the latest in earlier
    micro-batches, or thousands of years from now. With `per_feed`, it is compared only with its own
    feed. Late rows go to the late_readings table in `folder`, and all others to `on_time`.
    """

    _ON_TIME_LAYOUT = READINGS

    def __init__(
        self,
        readings: DataFrame,
        folder: Dataset,
        disorder_ms: int = 0,
        per_feed: bool = False,
    ):
        self._passed = AppendTable(folder / "on_time_readings", self._ON_TIME_LAYOUT)
        self._late = AppendTable(folder / "late_readings", READINGS)
        clock_schema = StructType([READINGS["sensor"], READINGS["arrival_ms"]])
        self._clocks = KeyedTable(folder / "feed_clocks", clock_schema, ["sensor"])
        self._readings = readings
        self._disorder_ms = disorder_ms
        self._per_feed = per_feed

    @property
    def flow(self) -> Flow:
        """The flow that splits the stream. Reading its output returns the late rows."""
        return Flow.to_handler(self._readings, self._split, self._late.read)

    @property
    def on_time(self) -> DataFrame:
        """The stream of on-time rows, for flows that allow the same `disorder_ms`."""
        return self._passed.stream(self._readings.sparkSession)

    def _split(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        arrival = F.col("arrival_ms")
        is_on_time = arrival.between(-_CLOCK_RANGE_MS, _CLOCK_RANGE_MS)
        prev_max_ms = dict(self._clocks.read(spark, before=batch_id).collect())
        for sensor, latest_ms in prev_max_ms.items():
            is_exempt = F.lit(self._per_feed) & (F.col("sensor") != sensor)
            is_on_time &= is_exempt | (arrival >= latest_ms - self._disorder_ms)
        is_late = ~is_on_time | arrival.isNull()

        # Metrics observed during the on-time write show whether the batch needs another scan.
        observation = Observation()
        on_time_df = df.observe(
            observation, *_batch_metrics(is_on_time, is_late)
        ).filter(is_on_time)
        self._passed.append(self._annotated(on_time_df, prev_max_ms), batch_id)
        metrics = observation.get
        batch_max_ms = {
            sensor: metrics[sensor] for sensor in SENSORS if metrics[sensor] is not None
        }
        if metrics["has_other_feeds"]:
            batch_max_ms = dict(
                df.filter(is_on_time).groupBy("sensor").agg(F.max(arrival)).collect()
            )

        new_max_ms = {
            sensor: max(ms, prev_max_ms.get(sensor, ms))
            for sensor, ms in batch_max_ms.items()
        }
        columns = {"sensor": list(new_max_ms), "arrival_ms": list(new_max_ms.values())}
        clocks_df = spark.createDataFrame(
            pa.table(columns), self._clocks.schema
        ).coalesce(1)
        late_df = df.filter(is_late) if metrics["has_late"] else df.limit(0)
        writes = [
            lambda: self._late.append(late_df, batch_id),
            lambda: self._clocks.upsert(clocks_df, batch_id),
        ]
        run_concurrently(spark, writes)
        if metrics["has_late"]:
            message = "late rows went to %s; consider a larger disorder_ms"
            log.warning(message, self._late.batch(batch_id).location)

    def _annotated(
        self, on_time_df: DataFrame, prev_max_ms: Mapping[str, int]
    ) -> DataFrame:
        """Hook to annotate an `on_time` batch, given each feed's latest arrival in prior batches."""
        return on_time_df


def _batch_metrics(is_on_time: Column, is_late: Column) -> list[Column]:
    """Return the aggregates to observe for a batch.

    Observed metrics cannot be grouped, so each known feed's latest arrival is a separate column.
    """
    sensor = F.col("sensor")
    arrival = F.when(is_on_time, F.col("arrival_ms"))
    return [
        F.max(is_late).alias("has_late"),
        F.max(~is_known_sensor()).alias("has_other_feeds"),
        *(F.max(F.when(sensor == name, arrival)).alias(name) for name in SENSORS),
    ]


def _aligned_shift_ms(step_ms: int) -> int:
    return _SHIFT_MS // step_ms * step_ms
