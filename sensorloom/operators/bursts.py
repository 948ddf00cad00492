"""Reports on bursts: runs of one user's records with no inactivity gap of `gap_ms` or more.

All reports use the slice summaries from `counters` to avoid shuffling raw readings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.functions.times import DAY_MS, HOUR_MS, floor_div, floor_to, utc_day
from sensorloom.operators.counters import BURST_GAP_MS, CountingRule, arrival_slices
from sensorloom.operators.feeds import filter_keyed_records
from sensorloom.operators.ordered import SUBSLICE, SLICE, cumulative_frame

SWEEP_THRESHOLDS_MS = (1_000, 2_000, 5_000, 10_000, 30_000, 60_000)


def burst_spans(readings: DataFrame, gap_ms: int = BURST_GAP_MS) -> DataFrame:
    """Return one row per user and burst_no, with start_ms, end_ms and n_records."""
    return (
        arrival_slices(readings, gap_ms)
        .groupBy("user_id", "burst_no")
        .agg(
            F.min("first_ms").alias("start_ms"),
            F.max("last_ms").alias("end_ms"),
            F.sum("n_records").alias("n_records"),
        )
    )


def summarise_bursts(readings: DataFrame, gap_ms: int = BURST_GAP_MS) -> DataFrame:
    """Return burst spans with their session count, elapsed time and record rate."""
    slice_no = floor_div("arrival_ms", gap_ms).alias(SLICE)
    sessions = (
        filter_keyed_records(readings)
        .select("user_id", slice_no, "session_id")
        .distinct()
    )
    # record_count excludes the first record after a gap, so add it back.
    count_adjustment = (F.col("burst_no") > 1).cast("long")
    duration_ms = F.col("end_ms") - F.col("start_ms")
    return (
        arrival_slices(readings, gap_ms)
        .join(sessions, ["user_id", SLICE])
        .groupBy("user_id", "burst_no")
        .agg(
            F.min("first_ms").alias("start_ms"),
            F.max("last_ms").alias("end_ms"),
            (F.max("record_count") + count_adjustment).alias("n_records"),
            F.count_distinct("session_id").alias("n_sessions"),
            F.max("elapsed_cs").alias("elapsed_cs"),
        )
        .withColumn("rate_hz", F.try_divide(F.col("n_records") * 1000.0, duration_ms))
    )


def sweep_thresholds(
    readings: DataFrame, thresholds_ms: Sequence[int] = SWEEP_THRESHOLDS_MS
) -> DataFrame:
    """Return burst counts and sizes for each inactivity gap threshold.

    Readings are scanned once, at the smallest threshold; larger thresholds merge those bursts.
    """
    exploded_thresholds = F.explode(
        F.lit(sorted(set(thresholds_ms))).cast("array<long>")
    )
    user_window = Window.partitionBy("user_id", "threshold_ms").orderBy("start_ms")
    is_new_burst = F.col("start_ms") - F.lag("end_ms").over(user_window) >= F.col(
        "threshold_ms"
    )
    totals = (
        burst_spans(readings, min(thresholds_ms))
        .withColumn("threshold_ms", exploded_thresholds)
        .withColumn(
            "burst_no",
            F.count(F.when(is_new_burst, 1)).over(cumulative_frame(user_window)),
        )
        .groupBy("user_id", "threshold_ms", "burst_no")
        .agg(
            (F.max("end_ms") - F.min("start_ms")).alias("length_ms"),
            F.sum("n_records").alias("n_records"),
        )
        .groupBy("threshold_ms")
        .agg(
            F.count("*").alias("n_bursts"),
            F.count_if(F.col("n_records") == 1).alias("n_single"),
            F.sum("length_ms").alias("total_ms"),
            F.max("length_ms").alias("longest_ms"),
            F.max("n_records").alias("most_records"),
        )
    )
    thresholds = readings.sparkSession.range(1).select(
        exploded_thresholds.alias("threshold_ms")
    )
    return thresholds.join(totals, "threshold_ms", "left").fillna(0)


def recording_time_per_day(
    readings: DataFrame, gap_ms: int = BURST_GAP_MS
) -> DataFrame:
    """Aggregate records, bursts and recording time per user and UTC day, splitting bursts at midnight."""
    # Split slices that span midnight into one subslice per day.
    sliced_readings = filter_keyed_records(readings).withColumns(
        {
            SLICE: floor_div("arrival_ms", gap_ms),
            SUBSLICE: floor_to("arrival_ms", DAY_MS),
        }
    )
    day_start = F.col(SUBSLICE)
    burst_end = F.max("last_ms").over(Window.partitionBy("user_id", "burst_ms"))
    return (
        CountingRule(gap_ms)
        .chain(sliced_readings)
        .groupBy("user_id", "burst_ms", SUBSLICE)
        .agg(F.max("last_ms").alias("last_ms"), F.sum("n_records").alias("n_records"))
        .withColumn(
            "ms",
            F.least(burst_end, day_start + DAY_MS) - F.greatest("burst_ms", day_start),
        )
        .groupBy("user_id", utc_day(day_start).alias("day"))
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_bursts"),
            F.sum("ms").alias("recording_ms"),
        )
    )


def peak_concurrency(spans: DataFrame) -> DataFrame:
    """Return the maximum number of `burst_spans` active in the same millisecond, per UTC hour.

    Uses a sweep line over start and end events. Bursts are clipped to each hour they overlap, so
    hours are independent and each window partition is bounded by the milliseconds in an hour.
    """
    hours = F.sequence(
        floor_to("start_ms", HOUR_MS), floor_to("end_ms", HOUR_MS), F.lit(HOUR_MS)
    )
    clipped_start = F.greatest("start_ms", "hour_ms")
    clipped_end = F.least(F.col("end_ms") + 1, F.col("hour_ms") + HOUR_MS)
    events = F.stack(F.lit(2), clipped_start, F.lit(1), clipped_end, F.lit(-1)).alias(
        "at_ms", "change"
    )
    hour_window = Window.partitionBy("hour_ms").orderBy("at_ms")
    return (
        spans.withColumn("hour_ms", F.explode(hours))
        .select("hour_ms", events)
        .groupBy("hour_ms", "at_ms")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("opened"),
        )
        .withColumn("level", F.sum("change").over(cumulative_frame(hour_window)))
        .groupBy("hour_ms")
        .agg(
            F.sum("opened").alias("n_bursts"),
            F.max("level").alias("peak_users"),
            F.max_by("at_ms", F.struct("level", -F.col("at_ms"))).alias("peak_ms"),
        )
    )
