"""Metrics for sensor sampling regularity and delivery latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.functions.slopes import median_slope
from sensorloom.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    floor_div,
    time_between,
    utc_day,
)
from sensorloom.operators.feeds import filter_keyed_records
from sensorloom.operators.ordered import (
    SLICE,
    WIDE_RANGE_SLICE_WIDTHS,
    with_preceding_aggregates,
)
from sensorloom.operators.percentiles import compute_exact_percentiles
from sensorloom.schemas import SERIES_KEYS
from sensorloom.session import checkpoint_frame

_SENSOR_SERIES = ["sensor", *SERIES_KEYS]


def sample_times(readings: DataFrame) -> DataFrame:
    """Collect distinct time_ms values into the sorted array `times` per sensor, series and minute.

    In this layout, each sample adds eight bytes to the shuffle and duplicates add nothing.
    """
    return (
        filter_keyed_records(readings)
        .groupBy(floor_div("time_ms", MINUTE_MS).alias(SLICE), *_SENSOR_SERIES)
        .agg(F.sort_array(F.collect_set("time_ms")).alias("times"))
    )


def get_sample_intervals(minute_buckets: DataFrame) -> DataFrame:
    """Pair each sample in `sample_times` (from_ms) with the next in its series (to_ms), if any."""
    passthrough_cols = minute_buckets.drop(SLICE, "times").columns
    n_pairs = F.array_size("times") - 1
    pairs = F.arrays_zip(F.slice("times", 1, n_pairs), F.slice("times", 2, n_pairs))
    series_window = Window.partitionBy(_SENSOR_SERIES).orderBy(SLICE)
    inner_intervals = minute_buckets.select(
        *passthrough_cols, F.inline(pairs).alias("from_ms", "to_ms")
    )
    boundary_intervals = minute_buckets.select(
        *passthrough_cols,
        F.array_max("times").alias("from_ms"),
        F.lead(F.array_min("times")).over(series_window).alias("to_ms"),
    )
    return inner_intervals.unionByName(boundary_intervals).withColumn(
        "interval_ms", time_between("from_ms", "to_ms")
    )


def compute_sampling_rates(minute_buckets: DataFrame) -> DataFrame:
    """Compute the sample count, median/p95/max interval and rate per series in `sample_times`.

    Intervals have low cardinality per series, since k distinct ones span at least k * k / 2 ms.
    """
    percentiles = {"median_ms": 50, "p95_ms": 95, "max_ms": 100}
    return compute_exact_percentiles(
        get_sample_intervals(minute_buckets), _SENSOR_SERIES, "interval_ms", percentiles
    ).select(
        *_SENSOR_SERIES,
        (F.col("n_values") + 1).alias("n_samples"),
        *percentiles,
        (1000.0 / F.col("median_ms")).alias("rate_hz"),
    )


def find_dropouts(readings: DataFrame, factor: int = 5) -> DataFrame:
    """Find gaps over `factor` times the series median and count other sensors' samples in each.

    To avoid a range join, take the difference of the recording's running sample count at the two
    gap boundaries. The sensor with the gap contributes no samples between them.
    """
    minute_buckets = checkpoint_frame(sample_times(readings))
    medians = compute_sampling_rates(minute_buckets).select(
        *_SENSOR_SERIES, "median_ms"
    )
    # Include the minute in the join key for the medians to avoid skew from long series.
    medians = minute_buckets.drop("times").join(medians, _SENSOR_SERIES)
    gap = F.struct("sensor", "from_ms", "to_ms", "median_ms").alias("hole")
    boundaries = F.stack(F.lit(2), F.col("from_ms") + 1, F.lit(-1), "to_ms", F.lit(1))
    boundary_rows = checkpoint_frame(
        get_sample_intervals(minute_buckets.join(medians, [SLICE, *_SENSOR_SERIES]))
        .filter(F.col("interval_ms") > F.try_multiply("median_ms", F.lit(factor)))
        .select(
            *SERIES_KEYS,
            gap,
            F.lit(0).alias("weight"),
            boundaries.alias("time_ms", "sign"),
        )
    )
    samples = minute_buckets.select(
        *SERIES_KEYS, F.explode("times").alias("time_ms"), F.lit(1).alias("weight")
    )
    running_counts = with_preceding_aggregates(
        samples.unionByName(boundary_rows, allowMissingColumns=True),
        SERIES_KEYS,
        ["time_ms", "weight"],
        {"earlier": (F.sum, F.col("weight"))},
        [MINUTE_MS],
    )
    return (
        running_counts.filter(F.col("weight") == 0)
        .groupBy(
            "hole.sensor", *SERIES_KEYS, "hole.from_ms", "hole.to_ms", "hole.median_ms"
        )
        .agg(F.sum(F.col("sign") * F.col("earlier")).alias("other_samples"))
    )


def compute_lag_percentiles(readings: DataFrame) -> DataFrame:
    """Compute exact percentiles of arrival_ms minus time_ms, per sensor and UTC day."""
    lag = F.col("lag_ms")
    lags = readings.filter(F.col("time_ms").isNotNull()).withColumns(
        {"day": utc_day("arrival_ms"), "lag_ms": time_between("time_ms", "arrival_ms")}
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    extra_aggs = [
        F.sum(F.when(lag < 0, F.col("count")).otherwise(0)).alias("n_negative"),
        F.min(lag).alias("min_ms"),
    ]
    report = compute_exact_percentiles(
        lags,
        ["sensor", "day"],
        "lag_ms",
        percentiles,
        WIDE_RANGE_SLICE_WIDTHS,
        extra_aggs,
    )
    return report.withColumnRenamed("n_values", "n_records")


def find_out_of_order_records(readings: DataFrame) -> DataFrame:
    """Return records that arrived after a newer record in the same series, adding `behind_ms`."""
    return (
        with_preceding_aggregates(
            filter_keyed_records(readings),
            _SENSOR_SERIES,
            ["arrival_ms", "seq"],
            {"newest_ms": (F.max, F.col("time_ms"))},
            widths=[10 * SECOND_MS],
            ties=True,
        )
        .filter(F.col("time_ms") < F.col("newest_ms"))
        .select(
            *readings.columns, time_between("time_ms", "newest_ms").alias("behind_ms")
        )
    )


def clock_offsets(readings: DataFrame) -> DataFrame:
    """Estimate each user's clock offset from the broker and its drift per day.

    Each user's records are reduced to the minimum lag per calendar day, which is least affected
    by network latency. Medians across days are then robust to late uploads and clock resets.
    """
    n_days = F.array_size("days")
    return (
        filter_keyed_records(readings)
        .groupBy("user_id", F.unix_date(utc_day("arrival_ms")).alias("day"))
        .agg(F.min(time_between("time_ms", "arrival_ms")).alias("lag"))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("day", "lag"))).alias("days"))
        .select(
            "user_id",
            n_days.cast("long").alias("n_days"),
            F.get(F.sort_array("days.lag"), F.shiftright(n_days - 1, 1)).alias(
                "lag_ms"
            ),
            median_slope(F.col("days.day"), F.col("days.lag")).alias(
                "drift_ms_per_day"
            ),
        )
    )
