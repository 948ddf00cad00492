"""Assign user-reported activity labels to recording windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import HOUR_MS, time_between
from sensorloom.operators.ordered import with_preceding_aggregates
from sensorloom.schemas import SERIES_KEYS


def with_labels(windows: DataFrame, labels: DataFrame, length_ms: int) -> DataFrame:
    """Add `label`: the activity shared by all labels that fully cover the window, or null.

    A sweep-line pass over each recording avoids a range join. It tracks the number of covering
    labels, the sum of their 64-bit activity hashes, and the label with the latest end time. The
    labels agree if the sum equals that label's hash times the count. `windows` is read twice, so
    checkpoint it first.
    """
    agg_specs = {
        "n_covering": (F.sum, F.col("n_covering")),
        "hashes": (F.sum, F.col("hashes")),
        "furthest": (F.max, F.col("furthest")),
    }
    # Coverage deltas have a null `_is_window`, so they sort before windows at the same timestamp.
    timeline = windows.withColumn("_is_window", F.lit(True)).unionByName(
        _get_coverage_deltas(labels, length_ms), allowMissingColumns=True
    )
    coverage = with_preceding_aggregates(
        timeline, SERIES_KEYS, ["window_ms", "_is_window"], agg_specs, [HOUR_MS]
    )
    n_covering = F.col("n_covering")
    activity = F.col("furthest.activity")
    labels_agree = (n_covering > 0) & (
        F.col("hashes") == n_covering * _hash_activity(activity)
    )
    label = F.when(labels_agree, activity).alias("label")
    return coverage.filter("_is_window").select(*windows.columns, label)


def _get_coverage_deltas(labels: DataFrame, length_ms: int) -> DataFrame:
    """Aggregate deltas by window start: +1 where a label's coverage begins, -1 where it ends."""
    sign = F.col("sign")
    coverage_end = F.col("end_ms") - (length_ms - 1)
    endpoints = F.stack(F.lit(2), "start_ms", F.lit(1), coverage_end, F.lit(-1)).alias(
        "window_ms", "sign"
    )
    return (
        labels.withColumn("activity", F.lower(F.trim("activity")))
        .filter("activity <> '' AND user_id IS NOT NULL")
        .filter(time_between("start_ms", "end_ms") >= length_ms)
        .fillna({"session_id": ""})
        .select(*SERIES_KEYS, "activity", "end_ms", endpoints)
        .groupBy("window_ms", *SERIES_KEYS)
        .agg(
            F.sum(sign).alias("n_covering"),
            F.sum(sign * _hash_activity(F.col("activity"))).alias("hashes"),
            F.max(F.struct("end_ms", "activity")).alias("furthest"),
        )
    )


def _hash_activity(activity: Column) -> Column:
    return F.xxhash64(activity).cast("decimal(19,0)")
