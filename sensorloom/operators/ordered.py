"""Ordered window operations that scale to skewed keys.

A window partitioned by user sorts all of a user's rows in one task, and a shared account can hold
a third of the data. These operators bucket each key's rows into slices, contiguous ranges of
positions (timestamps, offsets or ids), and partition by slice instead. State passes between slices
as a single summary row, or by replicating the few rows near a slice boundary.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sensorloom.functions.times import MINUTE_MS, floor_div
from sensorloom.operators.groups import AggregateSpec
from sensorloom.session import checkpoint_frame

log = logging.getLogger(__name__)

SLICE = "_slice"
SUBSLICE = "_part"

MAX_SLICE_ROWS_SETTING = "spark.sensorloom.maxSliceRows"
MAX_BROADCAST_SLICES = 100_000

# Slice widths for positions such as log offsets, which are not bounded by a date range.
WIDE_RANGE_SLICE_WIDTHS = (2**16, 2**16)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all preceding rows in the partition, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cut(df: DataFrame, position: str, width: int) -> DataFrame:
    """Add `SLICE` by bucketing `position` into ranges of `width`, and set `SUBSLICE` to 0.

    `position` must be non-null. Slice size is bounded if positions are unique per key. Otherwise
    see `split_skewed_slices`.
    """
    return df.withColumns(
        {SLICE: floor_div(position, width), SUBSLICE: F.lit(0).cast("long")}
    )


def split_skewed_slices(
    sliced_df: DataFrame,
    slice_sizes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame | None:
    """Split oversized slices by assigning `SUBSLICE` in `order`. Return None if there are none.

    `slice_sizes` holds `n_records` per key and slice, and should be checkpointed or cached.
    """
    n_rows, max_size = (
        slice_sizes.agg(F.sum("n_records"), F.max("n_records")).fillna(0).first()
    )
    limit = get_max_slice_rows(sliced_df.sparkSession, n_rows)
    if max_size <= limit:
        return None

    slice_keys = [*keys, SLICE]
    skewed_slices = slice_sizes.filter(F.col("n_records") > limit).select(slice_keys)
    n_skewed = skewed_slices.count()
    log.info("dividing %d slices of more than %d rows", n_skewed, limit)
    if n_skewed <= MAX_BROADCAST_SLICES:
        skewed_slices = F.broadcast(skewed_slices)
    # The sort samples its range boundaries, so checkpoint to give all consumers the same ids.
    split_df = checkpoint_frame(
        sliced_df.join(skewed_slices, slice_keys, "left_semi")
        .orderBy(*slice_keys, *order)
        .withColumn(SUBSLICE, F.monotonically_increasing_id())
    ).withColumn(SUBSLICE, floor_div(SUBSLICE, limit))
    return sliced_df.join(skewed_slices, slice_keys, "left_anti").unionByName(split_df)


def get_max_slice_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the row count above which a slice is split, for an input of `n_rows` rows.

    Splitting requires a sort, so by default it is limited to slices that would cause straggler
    tasks: those over a quarter of the rows per core. Override with `spark.sensorloom.maxSliceRows`.
    """
    target_rows = n_rows // (4 * spark.sparkContext.defaultParallelism)
    default_limit = min(max(target_rows, 100_000), 10_000_000)
    return int(spark.conf.get(MAX_SLICE_ROWS_SETTING, str(default_limit)))


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, AggregateSpec],
    widths: Sequence[int],
    ties: bool = False,
) -> DataFrame:
    """Add each aggregate in `folds` over the key's preceding rows, or null for its first row.

    Use sum for running totals and ranks, or the max of a struct that starts with the position to
    get the previous row. The position `order[0]` is bucketed into slices of `widths[0]`. The slice
    aggregates are scanned recursively, in groups of `widths[1]` slices and so on, and only the last
    level is sorted per key. Set `ties` if an unbounded number of rows can share a position. Keys
    must be non-null.
    """
    agg_fns = {name: agg_fn for name, (agg_fn, _) in folds.items()}
    input_df = df.withColumns({name: value for name, (_, value) in folds.items()})
    return _prefix_scan(input_df, keys, order, agg_fns, widths, ties)


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fns: Mapping[str, Callable[[str], Column]],
    widths: Sequence[int] = (),
    ties: bool = False,
) -> DataFrame:
    if not widths:
        window = preceding_frame(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumns(
            {name: agg_fn(name).over(window) for name, agg_fn in agg_fns.items()}
        )

    def aggregate_slices(sliced_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
        return sliced_df.groupBy(SLICE, SUBSLICE, *keys).agg(*agg_exprs, *extra_aggs)

    sliced_df = cut(df, order[0], widths[0])
    slice_aggs = aggregate_slices(sliced_df)
    if ties:
        slice_sizes = checkpoint_frame(
            aggregate_slices(sliced_df, F.count("*").alias("n_records"))
        )
        slice_aggs = slice_sizes.drop("n_records")
        if (
            split_df := split_skewed_slices(sliced_df, slice_sizes, keys, order)
        ) is not None:
            sliced_df, slice_aggs = split_df, aggregate_slices(split_df)

    slice_aggs = slice_aggs.withColumnsRenamed({SLICE: "_major", SUBSLICE: "_minor"})
    seed_rows = _prefix_scan(
        slice_aggs, keys, ["_major", "_minor"], agg_fns, widths[1:]
    )
    # Seed rows have a null position, so each sorts first within its slice.
    seeded_df = sliced_df.unionByName(
        seed_rows.withColumnsRenamed({"_major": SLICE, "_minor": SUBSLICE}),
        allowMissingColumns=True,
    )
    scanned_df = _prefix_scan(seeded_df, [SLICE, SUBSLICE, *keys], order, agg_fns)
    return scanned_df.filter(F.col(order[0]).isNotNull()).drop(SLICE, SUBSLICE)


def with_overlapping_slices(
    df: DataFrame,
    position: str,
    before: int = 0,
    after: int = 0,
    width: int = MINUTE_MS,
) -> DataFrame:
    """Add `SLICE`, replicating rows so that each slice's range extends by `before` and `after`.

    A window partitioned by slice then includes all neighbouring rows within that overlap. Filter
    on `is_original` afterwards to drop the replicas.
    """
    slice_ids = F.sequence(
        floor_div(position, width, -after), floor_div(position, width, before)
    )
    return df.withColumn(SLICE, F.explode(slice_ids))


def is_original(position: Column | str, width: int = MINUTE_MS) -> Column:
    """Check whether `position` falls within the row's slice rather than in an overlap region."""
    return floor_div(position, width) == F.col(SLICE)
