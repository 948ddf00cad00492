"""Flows pair a stream with its sink so that the query can be started, stopped and resumed."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorloom.session import settings_applied
from sensorloom.sources import files
from sensorloom.sources.datasets import Dataset

# A foreachBatch callback taking a micro-batch and its id. The batch is replayed after a failure.
BatchHandler = Callable[[DataFrame, int], None]
Reader = Callable[[SparkSession], DataFrame]

STATE_PARTITIONS_SETTING = "spark.sensorloom.statePartitions"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_CLUSTER_STATE_PARTITIONS = 200
_STREAMING = "org.apache.spark.sql.execution.streaming"
_DEFAULTS = {
    # Keep state off-heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    # Merge rows into sessions before the shuffle to limit skew from high-volume users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Upload only a changelog on each commit. Not used for short runs, which end before Spark compacts
# the changelogs into a snapshot and would force the next run to replay them all.
_CONTINUOUS_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local filesystem a plain rename is atomic, while Spark's default manager spawns subprocesses.
_LOCAL_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Flow:
    """A streaming query that has not been started. `read` returns its output so far."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Reader

    @classmethod
    def to_files(
        cls, df: DataFrame, target: Dataset, partition_by: Sequence[str] = ()
    ) -> "Flow":
        """Create a flow with an exactly-once file sink that batch jobs and streams can read."""
        writer = df.writeStream.format(target.provider)
        writer = writer.options(**target.options, path=target.location)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return cls(df.sparkSession, writer, partial(target.read, schema=df.schema))

    @classmethod
    def to_handler(
        cls,
        df: DataFrame,
        handler: BatchHandler,
        reader: Reader,
        output_mode: str = "append",
    ) -> "Flow":
        """Create a flow that passes `handler` each batch's new rows (changed rows in update mode)."""
        return cls(
            df.sparkSession,
            df.writeStream.outputMode(output_mode).foreachBatch(handler),
            reader,
        )

    def start(self, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from `checkpoint`.

        With a trigger `interval` such as '5 seconds', the query runs until stopped. Without one,
        it processes all available input and then stops.
        """
        defaults = {
            **_DEFAULTS,
            **(_CONTINUOUS_DEFAULTS if interval else {}),
            **(
                _LOCAL_FS_DEFAULTS
                if files.is_local_path(self.spark, checkpoint)
                else {}
            ),
        }
        settings = {
            key: value
            for key, value in defaults.items()
            if not self.spark.conf.get(key, None)
        }
        settings[_SHUFFLE_PARTITIONS] = str(get_state_partition_count(self.spark))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A query copies the session's settings when it starts.
        with settings_applied(self.spark, settings):
            writer = self.writer.queryName(checkpoint).trigger(**trigger)
            return writer.start(checkpointLocation=checkpoint)


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the state partition count for a new query. It cannot change after the first start.

    Uses `spark.sensorloom.statePartitions`, then the shuffle partitions if set, then the default
    parallelism. On a cluster that fallback is at least 200, as few executors may be up at startup.
    """
    configured = (
        spark.conf.get(key, None)
        for key in (STATE_PARTITIONS_SETTING, _SHUFFLE_PARTITIONS)
    )
    sc = spark.sparkContext
    min_partitions = (
        1 if sc.master.partition("[")[0] == "local" else _CLUSTER_STATE_PARTITIONS
    )
    return int(
        next(filter(None, configured), max(sc.defaultParallelism, min_partitions))
    )


def catch_up(flows: Mapping[str, Flow], checkpoint_dir: Dataset) -> None:
    """Run flows concurrently until each has processed all currently available input.

    Each flow checkpoints under its name in `checkpoint_dir`. If one fails, all are stopped.
    """
    queries = []
    try:
        for name, flow in flows.items():
            queries.append(flow.start((checkpoint_dir / name).location))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
