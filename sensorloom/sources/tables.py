"""Snapshot, append and keyed tables whose writes are safe to rerun or replay.

Each version or batch is committed atomically as one subdirectory, so readers never see a partial
write and a failed run leaves the last good result in place. A table supports one writer at a time.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sensorloom.session import get_checkpoint_dir
from sensorloom.sources import files
from sensorloom.sources.datasets import STAGING_DIR, Dataset, DatasetError

COMPACTION_STEP = 10
# Up to this size, processing a part or table in full is cheaper than pruning it.
SMALL_BYTES = 8 << 20

_N_BUCKETS = 1 << 16
_MAX_PUSHED_BUCKETS = 1_000
_MAX_BROADCAST_KEYS = 100_000


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognizes as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0)


def get_job_dataset(spark: SparkSession, out_dir: str | None = None) -> Dataset:
    """Return a job's Parquet directory: `out_dir`, or a new one under the checkpoint directory."""
    return Dataset(
        out_dir or f"{get_checkpoint_dir(spark)}/sensorloom-{uuid.uuid4().hex}"
    )


def save(
    df: DataFrame, dataset: Dataset, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as the next version of a `SnapshotTable` and read it back."""
    table = SnapshotTable(dataset, df.schema, partition_by)
    table.replace(df)
    return table.read(df.sparkSession)


def read_latest_snapshot(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Read the latest snapshot saved to `dataset`, inferring the schema from the files."""
    part_dfs = (
        part.read_as_stored(spark) for part in _list_current_parts(spark, dataset)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), part_dfs
    )


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table. Its current rows are the highest v<N> plus the inserts v<N>+<K>."""

    dataset: Dataset
    schema: StructType
    partition_by: Sequence[str] = ()

    def version(self, spark: SparkSession) -> int | None:
        """Return the current version number, or None before the first write."""
        return get_max_dir_number(spark, self.dataset, "v")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot. The result stays valid if the table is replaced later."""
        parts = _list_current_parts(spark, self.dataset)
        return reduce(
            DataFrame.union, (part.read(spark, self.schema) for part in parts)
        )

    def read_version(self, spark: SparkSession, version: int) -> DataFrame:
        """Read `version` as originally written, excluding its inserts."""
        return (self.dataset / f"v{version}").read(spark, self.schema)

    def retired_folders(self, spark: SparkSession) -> list[Dataset]:
        """List the directories of superseded versions and uncommitted staged writes."""
        current_parts = _list_current_parts(spark, self.dataset)
        staging_dir = self.dataset / STAGING_DIR
        names = (
            name
            for name in files.list_dir(spark, self.dataset.location)
            if name[0] == "v"
        )
        old_parts = [
            self.dataset / name
            for name in names
            if self.dataset / name not in current_parts
        ]
        return old_parts + [
            staging_dir / name for name in files.list_dir(spark, staging_dir.location)
        ]

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write `df` as the next version, or as `version`, which must exceed the current one."""
        if version is None:
            version = (self.version(df.sparkSession) or 0) + 1
        (self.dataset / f"v{version}").create(
            df.select(self.schema.names), self.partition_by
        )

    def insert(self, df: DataFrame) -> None:
        """Atomically append a checkpointed `df` to the current version without rewriting it."""
        if not df.isEmpty():
            base_part, *inserts = _list_current_parts(df.sparkSession, self.dataset)
            part = replace(
                base_part, location=f"{base_part.location}+{len(inserts) + 1}"
            )
            part.create(df.select(self.schema.names), self.partition_by)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one batch=<N> partition per micro-batch."""

    dataset: Dataset
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless an earlier attempt already committed it."""
        if _is_unwritten(df, self.dataset, "batch=", batch_id):
            self.batch(batch_id).create(df.select(self.schema.names))

    def batch(self, batch_id: int | str) -> Dataset:
        """Return the partition directory for `batch_id`. Pass '*' to match all batches."""
        return self.dataset / f"batch={batch_id}"

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an id below `before`."""
        df = self.read_numbered(spark)
        return (df if before is None else df.filter(F.col("batch") < before)).drop(
            "batch"
        )

    def read_numbered(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including the batch partition column."""
        schema_with_batch = StructType([*self.schema, StructField("batch", LongType())])
        if not files.exists(spark, self.dataset.location):
            return empty_frame(spark, schema_with_batch)
        return self.dataset.read(spark, schema_with_batch)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and future batches, reading each batch in full."""
        return self.batch("*").read_stream(spark, self.schema)


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table with one row per key, upserted by micro-batches. Append-only if `keys` is empty.

    Batch N writes its changed rows to part b<N>, which links to the previous part, and `read`
    returns the latest row per key. Ten similarly sized parts are compacted into one, so a large
    part is not rewritten until newer parts total half its size. Parts are sorted by a hash of
    `locality` (the keys by default), which lets lookups skip most of the data. `initial` holds the
    table's rows before the first batch.
    """

    dataset: Dataset
    schema: StructType
    keys: Sequence[str]
    initial: DataFrame | None = None
    locality: Column | None = None

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which must have unique keys. Replaying a batch is idempotent."""
        if not _is_unwritten(df, self.dataset, "b", batch_id):
            return
        spark = df.sparkSession
        part_sizes = self._parts(spark, batch_id)
        n_to_compact = _count_parts_to_compact(list(part_sizes.values()))
        ids_to_compact = list(part_sizes)[:n_to_compact]
        retained_ids = list(part_sizes)[n_to_compact:]
        df = self._stamped(df, batch_id)
        if ids_to_compact or (not part_sizes and self.initial is not None):
            df = self._stamped(
                self._newest(self._stored(spark, ids_to_compact).union(df)), batch_id
            )
        with (self.dataset / f"b{batch_id}").drafted(spark) as staging_dir:
            staging_dir.append(df.sortWithinPartitions("_bucket"))
            if retained_ids:
                files.make_dirs(
                    spark, (staging_dir / f"_follows{retained_ids[0]}").location
                )

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of the start of batch `before`."""
        part_ids = list(self._parts(spark, before))
        df = self._stored(spark, part_ids)
        return self._newest(df) if len(part_ids) > 1 else df.select(self.schema.names)

    def lookup(self, requested_df: DataFrame, before: int) -> DataFrame:
        """Like `read`, but keys absent from `requested_df` may be pruned before the shuffle."""
        spark = requested_df.sparkSession
        part_sizes = self._parts(spark, before)
        if sum(part_sizes.values()) <= SMALL_BYTES:
            return self.read(spark, before)
        df = self._stored(spark, list(part_sizes))
        keys_df = requested_df.select(*self.keys).distinct()
        bucket_counts = dict(keys_df.groupBy(self._bucket()).count().collect())
        if len(bucket_counts) <= _MAX_PUSHED_BUCKETS:
            df = df.filter(F.col("_bucket").isin(list(bucket_counts)))
        if sum(bucket_counts.values()) <= _MAX_BROADCAST_KEYS:
            keys_df = F.broadcast(keys_df)
        return self._newest(df.join(keys_df, list(self.keys), "left_semi"))

    def _parts(self, spark: SparkSession, before: int | None) -> dict[int, int]:
        """Map each active part's id to its size in bytes, newest first."""
        has_previous = before is not None and files.exists(
            spark, self._part(before - 1).location
        )
        part_id = (
            before - 1
            if has_previous
            else get_max_dir_number(spark, self.dataset, "b", before)
        )
        part_sizes = {}
        while part_id is not None:
            part_sizes[part_id] = files.size(spark, self._part(part_id).location)
            part_id = get_max_dir_number(spark, self._part(part_id), "_follows")
        return part_sizes

    def _part(self, part_id: int) -> Dataset:
        return self.dataset / f"b{part_id}"

    def _stored(self, spark: SparkSession, part_ids: Sequence[int]) -> DataFrame:
        if part_ids:
            metadata_fields = (
                StructField(name, LongType()) for name in ("_batch_id", "_bucket")
            )
            part_names = [f"b{part_id}" for part_id in part_ids]
            return self.dataset.read(
                spark, StructType([*self.schema, *metadata_fields]), part_names
            )
        initial_df = (
            empty_frame(spark, self.schema) if self.initial is None else self.initial
        )
        return self._stamped(initial_df, -1)

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        batch_id_col = F.lit(batch_id).cast("long").alias("_batch_id")
        return df.select(
            *self.schema.names, batch_id_col, self._bucket().alias("_bucket")
        )

    def _bucket(self) -> Column:
        columns = self.keys if self.locality is None else [self.locality]
        return F.pmod(F.xxhash64(F.lit(0), *columns), F.lit(_N_BUCKETS))

    def _newest(self, df: DataFrame) -> DataFrame:
        if self.keys:
            value_cols = (name for name in self.schema.names if name not in self.keys)
            latest_values = (
                F.max_by(name, "_batch_id").alias(name) for name in value_cols
            )
            df = df.groupBy(*self.keys).agg(*latest_values)
        return df.select(self.schema.names)


def get_max_dir_number(
    spark: SparkSession, dataset: Dataset, prefix: str, below: int | None = None
) -> int | None:
    """Return the highest N among subdirectories named <prefix><N>, or None if none match."""
    matches = (
        re.fullmatch(prefix + r"(\d+)", n)
        for n in files.list_dir(spark, dataset.location)
    )
    numbers = (int(match[1]) for match in matches if match)
    return max((n for n in numbers if below is None or n < below), default=None)


def _list_current_parts(spark: SparkSession, dataset: Dataset) -> list[Dataset]:
    version = get_max_dir_number(spark, dataset, "v")
    if version is None:
        raise DatasetError(f"{dataset.location} has not been written yet")
    insert_ids = range(
        1, (get_max_dir_number(spark, dataset, rf"v{version}\+") or 0) + 1
    )
    return [
        dataset / f"v{version}",
        *(dataset / f"v{version}+{insert_id}" for insert_id in insert_ids),
    ]


def _count_parts_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the newest parts to compact into the next part."""
    n_similar = min(len(sizes), 1)
    while n_similar < len(sizes) and sizes[n_similar] <= max(
        SMALL_BYTES, 2 * sum(sizes[:n_similar])
    ):
        n_similar += 1
    return n_similar if n_similar + 1 >= COMPACTION_STEP else 0


def _is_unwritten(df: DataFrame, table: Dataset, prefix: str, batch_id: int) -> bool:
    spark = df.sparkSession
    if not files.exists(spark, (table / f"{prefix}{batch_id}").location):
        return True
    if get_max_dir_number(spark, table, prefix) > batch_id:
        # Only the latest batch is ever replayed. Skipping an older one would lose new rows.
        raise DatasetError(f"{table.location} is ahead of the checkpoint of its stream")
    # A stateful stream commits its state only after the batch has been fully consumed.
    df.write.format("noop").mode("append").save()
    return False
