"""Join group-level aggregates back to their rows, using salting to handle skewed groups.

A window over the group would put all its rows in one task. So would an unsalted join with its
aggregate: that side is already partitioned by the key, so AQE skips its skew join optimization.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An aggregate function that can merge its own partial results (e.g. sum, max) and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column]

_N_SALT_BUCKETS = 4_096


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    agg_specs: Mapping[str, AggregateSpec],
    salt_by: str,
) -> DataFrame:
    """Add each aggregate in `agg_specs`, computed over all rows with the same `keys`.

    Keys must be non-null, and the `salt_by` column must vary within a group. Its hash splits the
    group into a bounded number of salt buckets, and only their partial aggregates are merged per
    group. `df` is read twice.
    """
    salted_keys = [*keys, "_salt"]
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_N_SALT_BUCKETS))
    )
    window = Window.partitionBy(*keys)
    group_aggs = (
        salted_df.groupBy(salted_keys)
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in agg_specs.items())
        )
        .withColumns(
            {name: agg_fn(name).over(window) for name, (agg_fn, _) in agg_specs.items()}
        )
    )
    return salted_df.join(group_aggs, salted_keys).drop("_salt")
