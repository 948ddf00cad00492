"""Find runs of equal values (gaps and islands) in a series of any length.

Runs are detected within each slice first. Only a slice's first and last runs can cross its
boundaries, so only those are merged per key.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorloom.functions.times import MINUTE_MS, floor_div, time_between
from sensorloom.operators.ordered import SLICE, cumulative_frame


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    max_step: int | None = None,
    min_rows: int = 1,
    width: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Collapse consecutive rows with equal `value_cols`, at most `max_step` apart, into one row.

    `order_col` must be unique within a key. The result contains the keys, the values, `run_start`,
    `run_end`, `run_rows` and the sum of each column in `sum_cols`.
    """
    position = F.col(order_col)
    has_min_rows = F.col("run_rows") >= min_rows
    is_boundary = F.col("_first") | F.col("_last")

    slice_keys = [SLICE, *keys]
    slice_window = _run_window(slice_keys)
    run_cols = {
        SLICE: floor_div(position, width),
        "run_start": position,
        "run_end": position,
        "run_rows": F.lit(1),
    }
    flags = {
        "_continues": _continues(slice_window, value_cols, max_step),
        "_repeats": F.col(value_cols[0]) == F.lead(value_cols[0]).over(slice_window),
        "_first": F.lag(position).over(slice_window).isNull(),
        "_last": F.lead(position).over(slice_window).isNull(),
    }
    # When runs are rare, most rows differ from both neighbours and can be filtered out early.
    is_candidate = has_min_rows | is_boundary | F.col("_continues") | F.col("_repeats")
    single_row_runs = df.withColumns(run_cols).withColumns(flags).filter(is_candidate)

    # Boundary runs have a null `_inside`, which groups them together across slices.
    merge_keys = ["_inside", *keys]
    crosses_boundary = F.col("_first") & _continues(
        _run_window(merge_keys), value_cols, max_step
    )
    slice_runs = (
        _merge_adjacent_runs(single_row_runs, slice_keys, value_cols, sum_cols)
        .filter(is_boundary | has_min_rows)
        .withColumn("_inside", F.when(~is_boundary, F.col(SLICE)))
        .withColumn("_continues", crosses_boundary)
    )
    merged_runs = _merge_adjacent_runs(
        slice_runs, merge_keys, value_cols, sum_cols
    ).filter(has_min_rows)
    return merged_runs.select(
        *keys, *value_cols, "run_start", "run_end", "run_rows", *sum_cols
    )


def _run_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("run_start")


def _continues(
    window: WindowSpec, value_cols: Sequence[str], max_step: int | None
) -> Column:
    """Return whether a partial run continues the previous one."""
    conditions = [F.col(name) == F.lag(name).over(window) for name in value_cols]
    if max_step is not None:
        conditions.append(
            time_between(F.lag("run_end").over(window), "run_start") <= max_step
        )
    return F.coalesce(reduce(and_, conditions), F.lit(False))


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each partial run flagged `_continues` into the previous one with the same keys."""
    run_id = F.count_if(~F.col("_continues")).over(cumulative_frame(_run_window(keys)))
    return (
        partial_runs.withColumn("_run_no", run_id)
        .groupBy(*keys, "_run_no")
        .agg(
            *(F.min(name).alias(name) for name in ("run_start", *value_cols)),
            *(F.max(name).alias(name) for name in ("run_end", "_first", "_last")),
            *(F.sum(name).alias(name) for name in ("run_rows", *sum_cols)),
        )
    )
