"""Detect new users in a stream and emit roster snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sensorloom.operators.roster import (
    first_seen,
    build_incremental_snapshots,
    with_roster_size,
)
from sensorloom.schemas import FIRST_SEEN
from sensorloom.session import cached
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.tables import KeyedTable, empty_frame
from sensorloom.streaming.flows import BatchHandler


def new_users(readings: DataFrame) -> DataFrame:
    """Emit each user's `FIRST_SEEN` row once, in their first micro-batch. Use update mode.

    Unlike `dropDuplicates`, an aggregation keeps the earliest row and pre-aggregates before the
    shuffle. It emits every user present in a batch, so new users are identified as those whose
    rows all have the same micro-batch timestamp, which is stable across restarts.
    """
    timestamped = readings.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return first_seen(timestamped, is_new).filter("_is_new").select(FIRST_SEEN.names)


class LiveRoster:
    """A micro-batch handler for `new_users` that passes roster snapshots to `emit`.

    Known users are stored in `folder`, one row each. User ids in `saved` seed the roster: they
    appear in every snapshot but never trigger one. `layout` is the schema of the input batches.
    """

    def __init__(
        self,
        folder: Dataset,
        emit: BatchHandler,
        saved: DataFrame | None = None,
        layout: StructType = FIRST_SEEN,
    ):
        layout = StructType([*layout, StructField("roster_size", LongType())])
        if saved is not None:
            initial_users = saved.withColumn("roster_size", F.lit(0))
            empty_df = empty_frame(saved.sparkSession, layout)
            saved = empty_df.unionByName(initial_users, allowMissingColumns=True)
        self.members = KeyedTable(folder, layout, keys=(), initial=saved)
        self._emit, self._saved = emit, saved
        self._last_batch, self._last_size = None, 0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self._saved is not None:
            batch = batch.join(self._saved.select("user_id"), "user_id", "left_anti")
        # Spark 4.1 cannot cache a batch with the sort order it inherits from the aggregation.
        with cached(batch.sortWithinPartitions("first_ms")) as new_users_df:
            n_new = new_users_df.count()
            if n_new == 0:
                return
            n_known = self._size_before(spark, batch_id)
            self.members.upsert(with_roster_size(new_users_df, n_known), batch_id)
        self._last_batch, self._last_size = batch_id, n_known + n_new
        members = self.members.read(spark, before=batch_id + 1)
        self._emit(
            build_incremental_snapshots(members, n_known, n_known + n_new), batch_id
        )

    def _size_before(self, spark: SparkSession, batch_id: int) -> int:
        """Return the roster size before `batch_id`.

        The size is cached, and recounted only for the handler's first batch or a retried one.
        """
        if self._last_batch is not None and self._last_batch < batch_id:
            return self._last_size
        return self.members.read(spark, before=batch_id).count()
