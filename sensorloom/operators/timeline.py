"""Build activity episodes from all four sensors and derive engagement scores from them."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.functions.times import MINUTE_MS, SECOND_MS, floor_div
from sensorloom.operators import activity
from sensorloom.operators.activity import WINDOW_KEY, WINDOW_MS
from sensorloom.operators.feeds import filter_keyed_records
from sensorloom.operators.ordered import SLICE, is_original, with_overlapping_slices
from sensorloom.operators.runs import collapse_runs
from sensorloom.operators.samples import (
    get_light_samples,
    motion_samples,
    with_magnitude,
)
from sensorloom.operators.signals import compute_light_exposure
from sensorloom.schemas import MOTION_SENSORS, SERIES_KEYS

# Activity assigned to every episode when there were no training labels.
UNKNOWN = "unknown"
# Fusion weight of the light sensor relative to a motion sensor. Its accuracy alone is below 50%.
LIGHT_FUSION_WEIGHT = 0.3
# Assumed fraction of the user's attention on the phone during each activity.
ATTENTION_BY_ACTIVITY = {
    "handling": 1.0,
    "riding": 0.5,
    "walking": 0.4,
    "resting": 0.2,
    "running": 0.1,
}
# The weight of each component in the engagement score.
SCORE_WEIGHTS = {
    "attention": 0.5,
    "visibility": 0.2,
    "continuity": 0.15,
    "persistence": 0.15,
}


def build_sensor_windows(readings: DataFrame) -> DataFrame:
    """Build `activity_windows` for all four sensors, treating light as a single-axis vector."""
    motion = motion_samples(readings.filter(F.col("sensor").isin(*MOTION_SENSORS)))
    light = get_light_samples(readings.filter(F.col("sensor") == "light")).withColumns(
        {"x": F.col("lux"), "y": F.lit(0.0), "z": F.lit(0.0)}
    )
    return activity.activity_windows(motion, min_samples=4).unionByName(
        activity.activity_windows(with_magnitude(light), min_samples=1)
    )


def episodes(
    model: PipelineModel,
    windows: DataFrame,
    smoothing_ms: int = 2 * WINDOW_MS,
    max_gap_ms: int = 10 * SECOND_MS,
) -> DataFrame:
    """Segment each recording into episodes of a single activity.

    Takes the output of `build_sensor_windows` and a model trained on it. The fused probabilities
    are averaged over `smoothing_ms` on either side to suppress brief misclassifications. An
    episode can span data gaps of up to `max_gap_ms`.
    """
    labels = activity.get_activity_labels(model)
    fused = _fuse_predictions(activity.predict(model, windows), len(labels))
    smoothing_radius = smoothing_ms // WINDOW_MS
    series_window = Window.partitionBy(SLICE, *SERIES_KEYS).orderBy("window_no")
    smoothing_window = series_window.rangeBetween(-smoothing_radius, smoothing_radius)
    moving_averages = [
        F.avg(F.get("probabilities", i)).over(smoothing_window)
        for i in range(len(labels))
    ]
    classified = (
        with_overlapping_slices(
            fused, "window_ms", before=smoothing_ms, after=smoothing_ms
        )
        .withColumn("window_no", floor_div("window_ms", WINDOW_MS))
        .withColumn("smoothed", F.array(*moving_averages).cast("array<double>"))
        .filter(is_original("window_ms"))
        .withColumn(
            "activity", activity.most_likely_activity(F.col("smoothed"), labels)
        )
        .withColumn("confidence", F.array_max("smoothed"))
        .fillna({"activity": UNKNOWN})
    )
    sum_cols = ["confidence", "n_sensors"]
    return collapse_runs(
        classified,
        SERIES_KEYS,
        "window_ms",
        ["activity"],
        sum_cols,
        max_gap_ms + WINDOW_MS,
    ).select(
        *SERIES_KEYS,
        F.col("run_start").alias("start_ms"),
        F.try_add("run_end", F.lit(WINDOW_MS)).alias("end_ms"),
        "activity",
        F.col("run_rows").alias("n_windows"),
        (F.col("confidence") / F.col("run_rows")).alias("confidence"),
        (F.col("n_sensors") / F.col("run_rows")).alias("mean_sensors"),
    )


def engagement(
    readings: DataFrame,
    timeline: DataFrame,
    attention_by_activity: Mapping[str, float] = ATTENTION_BY_ACTIVITY,
    weights: Mapping[str, float] = SCORE_WEIGHTS,
) -> DataFrame:
    """Compute an engagement score from 0 to 1 for each recording from its readings and `episodes`.

    The score is the weighted mean of the non-null components below, and `evidence` is their
    fraction of the total weight.

    attention: the mean of `attention_by_activity` over the recognised windows.
    visibility: the fraction of time covered by light readings that was not dark (e.g. in a pocket).
    continuity: the fraction of seconds with data. Gaps are measured within ten-minute buckets, so
        a clock jump of years does not count as a gap.
    persistence: increases with the recorded time, reaching 0.63 at one minute.
    """
    visibility = compute_light_exposure(
        get_light_samples(readings.filter(F.col("sensor") == "light"))
    ).select(
        *SERIES_KEYS, (1 - F.try_divide("dark_ms", "covered_ms")).alias("visibility")
    )
    weighted_sum = sum(F.zeroifnull(name) * weight for name, weight in weights.items())
    available_weight = sum(
        F.col(name).isNotNull().cast("int") * weight for name, weight in weights.items()
    )
    score = F.col("engagement")
    level = (
        F.when(score >= 2 / 3, "high")
        .when(score >= 1 / 3, "medium")
        .when(score >= 0, "low")
    )
    return (
        _summarize_recording_behaviour(readings)
        .join(
            _compute_attention(timeline, attention_by_activity),
            list(SERIES_KEYS),
            "left",
        )
        .join(visibility, list(SERIES_KEYS), "left")
        .select(*SERIES_KEYS, "recorded_ms", "main_activity", *SCORE_WEIGHTS)
        .withColumn("engagement", F.try_divide(weighted_sum, available_weight))
        .withColumns(
            {"level": level, "evidence": available_weight / sum(weights.values())}
        )
    )


def _fuse_predictions(predictions: DataFrame, n_activities: int) -> DataFrame:
    """Fuse the per-sensor probabilities in each window as a normalised weighted product.

    Missing sensors do not contribute. Windows with only light data are dropped.
    """
    is_light = F.col("sensor") == "light"
    sensor_weight = F.when(is_light, LIGHT_FUSION_WEIGHT).otherwise(1.0)
    # Additive smoothing prevents one overconfident sensor from ruling out an activity.
    weighted_log_probs = (
        sensor_weight * F.log(F.get("probabilities", i) + 0.02)
        for i in range(n_activities)
    )
    joint = F.array(*(F.exp(F.sum(log_prob)) for log_prob in weighted_log_probs)).cast(
        "array<double>"
    )
    return (
        predictions.groupBy(*WINDOW_KEY)
        .agg(
            joint.alias("joint"),
            F.count("*").alias("n_sensors"),
            F.bool_or(~is_light).alias("has_motion"),
        )
        .filter("has_motion")
        .withColumn("total", F.aggregate("joint", F.lit(0.0), lambda acc, p: acc + p))
        .withColumn("probabilities", F.transform("joint", lambda p: p / F.col("total")))
    )


def _summarize_recording_behaviour(readings: DataFrame) -> DataFrame:
    return (
        filter_keyed_records(readings)
        .select(*SERIES_KEYS, floor_div("time_ms", SECOND_MS).alias("second"))
        .distinct()
        .groupBy(*SERIES_KEYS, floor_div("second", 600))
        .agg(
            F.count("*").alias("seconds"),
            (F.max("second") - F.min("second") + 1).alias("span"),
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            (F.sum("seconds") * SECOND_MS).alias("recorded_ms"),
            (F.sum("seconds") / F.sum("span")).alias("continuity"),
        )
        .withColumn("persistence", 1 - F.exp(-F.col("recorded_ms") / MINUTE_MS))
    )


def _compute_attention(
    timeline: DataFrame, attention_by_activity: Mapping[str, float]
) -> DataFrame:
    lookup = F.map_from_arrays(
        F.lit(list(attention_by_activity)), F.lit(list(attention_by_activity.values()))
    )
    attention = F.try_element_at(lookup, F.col("activity"))
    n_windows = F.col("n_windows")
    return (
        timeline.groupBy(*SERIES_KEYS, "activity")
        .agg(F.sum(n_windows).alias("n_windows"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max(F.struct(n_windows, "activity")).activity.alias("main_activity"),
            (
                F.sum(attention * n_windows)
                / F.sum(F.when(attention.isNotNull(), n_windows))
            ).alias("attention"),
        )
    )
