"""Compute exact percentiles without collecting a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.operators.groups import with_group_aggregates
from sensorloom.operators.ordered import with_preceding_aggregates
from sensorloom.session import checkpoint_frame


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    widths: Sequence[int] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return `n_values` and each named percentile p per key, at nearest rank ceil(p * n / 100).

    Builds a histogram of the integer `value_col`, then accumulates the counts in value order. Pass
    `widths` (see `with_preceding_aggregates`) unless the cardinality per key is bounded.
    `extra_aggs` are computed over the histogram, whose `count` column holds each value's frequency.
    Null values are not counted, and are only allowed when `widths` is empty.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count(value_col).alias("count"))
    count_spec = (F.sum, F.col("count"))
    if widths:
        totals_df = with_group_aggregates(
            checkpoint_frame(histogram), keys, {"n_values": count_spec}, value_col
        )
    else:
        totals_df = histogram.withColumn(
            "n_values", F.sum("count").over(Window.partitionBy(*keys))
        )

    def compute_percentile(percent: int) -> Column:
        is_within_rank = F.zeroifnull("below") * 100 < F.col("n_values") * percent
        return F.max(F.when(is_within_rank, F.col(value_col)))

    return (
        with_preceding_aggregates(
            totals_df, keys, [value_col], {"below": count_spec}, widths
        )
        .groupBy(*keys, "n_values")
        .agg(
            *extra_aggs,
            *(
                compute_percentile(percent).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
