"""Compute counters and the roster from a multi-producer log of encoded readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorloom.operators import messages
from sensorloom.operators.counters import with_published_fields
from sensorloom.schemas import DEAD_LETTERS, ROSTER, STATS, USER_STATE
from sensorloom.session import UNSORTED_WRITE_SETTINGS, settings_applied
from sensorloom.sources import files
from sensorloom.sources.datasets import Dataset, DatasetError
from sensorloom.sources.registry import Registry
from sensorloom.sources.tables import AppendTable
from sensorloom.streaming.counters import LiveCounters
from sensorloom.streaming.flows import Flow, catch_up
from sensorloom.streaming.roster import LiveRoster, new_users

# Unique key of a log message, and the tie-breaker for messages arriving in the same millisecond.
SOURCE_COLUMNS = ("producer", "sensor", "shard", "source_no")

_SOURCE_COLUMN_RENAMES = {"topic": "sensor", "log_offset": "source_no"}
_DECODED_TABLE = "decoded_log"


def build_merged_log(
    readings: DataFrame, dump: DataFrame, registry: Registry
) -> DataFrame:
    """Union encodable `readings` with a deduplicated broker `dump` into one message log.

    The readings are encoded under producer 'feeds', and the dump's messages get producer 'other'.
    """
    encoded = messages.encode_readings(readings, registry).select(
        F.lit("feeds").alias("producer"),
        F.col("sensor").alias("topic"),
        F.lit(0).cast("long").alias("shard"),
        F.col("seq").alias("log_offset"),
        F.timestamp_millis("arrival_ms").alias("arrived_at"),
        *messages.MESSAGE_COLUMNS,
    )
    return encoded.unionByName(
        messages.deduplicate_by_offset(dump).withColumn("producer", F.lit("other"))
    )


class LogConsumers:
    """Three independent `flows` that consume a `build_merged_log` stream and write to `folder`.

    An upstream flow decodes each message once into the shared decoded_log table. The table is
    partitioned by status, so invalid messages and tombstones can be read without a full scan.
    """

    def __init__(self, log: DataFrame, registry: Registry, folder: Dataset):
        self._spark = log.sparkSession
        self._decoding, decoded = _build_decode_flow(
            log, registry, folder / _DECODED_TABLE
        )
        invalid = decoded.filter(~messages.is_valid_message()).select(
            "producer", *DEAD_LETTERS.names
        )
        valid = decoded.filter(messages.is_valid_message()).withColumnsRenamed(
            _SOURCE_COLUMN_RENAMES
        )
        readings = valid.select(
            *SOURCE_COLUMNS, "user_id", "time_ms", "session_id", "arrival_ms"
        )

        stats_fields = [*STATS.fields[2:], USER_STATE["elapsed_cs"]]
        schema = StructType([*readings.select(*SOURCE_COLUMNS).schema, *stats_fields])
        self._stats = AppendTable(folder / "stats", schema)
        counters = LiveCounters(
            folder / "counters", self._publish, order=("arrival_ms", *SOURCE_COLUMNS)
        )

        # The roster orders records by arrival time, sensor and seq.
        position = {"sensor": F.struct(*SOURCE_COLUMNS[:-1]), "seq": F.col("source_no")}
        new_users_df = new_users(readings.withColumns(position))
        snapshots = AppendTable(folder / "user_ids", ROSTER)
        self._roster = LiveRoster(
            folder / "members", snapshots.append, layout=new_users_df.schema
        )
        self.flows = {
            "stats": Flow.to_handler(readings, counters, self._stats.read),
            "user_ids": Flow.to_handler(
                new_users_df, self._roster, snapshots.read, "update"
            ),
            "dead_letters": Flow.to_files(invalid, folder / "dead_letters"),
        }

    def catch_up(self, checkpoints: Dataset) -> None:
        """Decode all available messages, then process them with each of the `flows`."""
        spark = self._spark
        started_flows = files.list_dir(spark, checkpoints.location)
        if _DECODED_TABLE not in started_flows and any(
            name in started_flows for name in self.flows
        ):
            # Flows checkpointed against the raw log would reprocess every decoded message.
            raise DatasetError(
                f"{checkpoints.location} lacks {_DECODED_TABLE}; use a new output folder"
            )
        with settings_applied(spark, UNSORTED_WRITE_SETTINGS):
            catch_up({_DECODED_TABLE: self._decoding}, checkpoints)
        # Decoded rows are narrow, so packing files by size would give each task more rows to sort.
        split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
        with settings_applied(spark, {"spark.sql.files.openCostInBytes": split_size}):
            catch_up(self.flows, checkpoints)

    def effects(self) -> DataFrame:
        """Return each keyed message with the updated counters and, for a new user, roster size."""
        spark = self._spark
        tombstones = self._decoding.read(spark).filter(F.col("status") == "tombstone")
        tombstones = tombstones.withColumnsRenamed(_SOURCE_COLUMN_RENAMES).dropna(
            subset="user_id"
        )
        keyed = self._stats.read(spark).unionByName(
            tombstones, allowMissingColumns=True
        )
        members = self._roster.members.read(spark)
        first_seen = members.selectExpr(
            "first_sensor.*", "first_seq AS source_no", "roster_size"
        )
        columns = (
            *SOURCE_COLUMNS,
            "user_id",
            "arrival_ms",
            "record_count",
            "elapsed_cs",
            "roster_size",
        )
        return keyed.join(first_seen, list(SOURCE_COLUMNS), "left").select(*columns)

    def _publish(self, stats_df: DataFrame, batch_id: int) -> None:
        self._stats.append(with_published_fields(stats_df), batch_id)


def _build_decode_flow(
    log: DataFrame, registry: Registry, table: Dataset
) -> tuple[Flow, DataFrame]:
    """Return a flow that decodes `log` into `table`, and a stream that reads from that table.

    Reading values are dropped because no consumer needs them. Only invalid messages retain their
    raw columns.
    """
    raw_cols = ("arrived_at", *messages.MESSAGE_COLUMNS)
    raw_if_invalid = {
        name: F.when(~messages.is_valid_message(), F.col(name)) for name in raw_cols
    }
    decoded = messages.decode(log, registry).withColumns(raw_if_invalid)
    df = decoded.select(*decoded.drop("vals", "status").columns, "status")
    # Pre-create the sink's metadata directory so a reader that starts first skips uncommitted files.
    files.make_dirs(log.sparkSession, (table / "_spark_metadata").location)
    return Flow.to_files(df, table, ["status"]), table.read_stream(
        log.sparkSession, df.schema
    )
