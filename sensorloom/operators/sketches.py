"""Approximate aggregates using fixed-size, mergeable sketches. Only the sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import utc_day
from sensorloom.functions.vectors import expected_length, is_finite
from sensorloom.operators.feeds import filter_keyed_records
from sensorloom.operators.usage import ALL
from sensorloom.schemas import SERIES_KEYS

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def daily_sketches(readings: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of users and recordings for each sensor and UTC day.

    The default size has a standard error of 0.8 percent. Ids are hashed first because the
    sketch skips the empty string, which is a valid id.
    """
    return (
        filter_keyed_records(readings)
        .groupBy(utc_day("arrival_ms").alias("day"), "sensor")
        .agg(
            F.hll_sketch_agg(F.xxhash64("user_id"), log2_registers).alias("users"),
            F.hll_sketch_agg(F.xxhash64(*SERIES_KEYS), log2_registers).alias(
                "sessions"
            ),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and recordings per sensor and day, with totals, from `daily_sketches`."""
    return (
        sketches.withColumn("period", F.col("day").cast("string"))
        .cube("sensor", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
            F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("approx_sessions"),
        )
        .fillna(ALL)
    )


def estimate_value_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTS, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of finite values per sensor axis, with rank error at most n / `accuracy`."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        readings.filter(F.array_size("vals") == expected_length(F.col("sensor")))
        .select("sensor", F.posexplode("vals").alias("axis", "value"))
        .filter(is_finite(F.col("value")))
        .groupBy("sensor", "axis")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", fractions, accuracy).alias("estimate"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select("sensor", "axis", "n_values", F.inline(F.arrays_zip("pct", "estimate")))
        .select("sensor", "axis", "pct", "n_values", "estimate")
    )


def find_heavy_hitters(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all users with at least `min_share` of a feed's keyed rows, and none with under half that.

    A frequent-items sketch with m counters has an error below 3.5 n / m regardless of input order.
    With m = 40 / `min_share`, that is less than a tenth of the threshold.
    """
    top_users = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(40 / min_share)),
    )
    return (
        readings.filter(F.col("user_id").isNotNull())
        .groupBy("sensor")
        .agg(top_users.alias("top"), F.count("*").alias("feed_rows"))
        .select("sensor", F.inline("top").alias("user_id", "approx_rows"), "feed_rows")
        .filter(F.col("approx_rows") >= F.col("feed_rows") * (0.75 * min_share))
    )
