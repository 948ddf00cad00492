"""Activity recognition with a random forest over two-second windows of sensor data.

Features are based on vector magnitudes, so they are independent of phone orientation and contain
nothing that identifies a user.
"""

import math
from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.vectors import AXES, euclidean_length
from sensorloom.operators.signals import compute_window_features
from sensorloom.schemas import SENSORS, SERIES_KEYS
from sensorloom.session import cached, run_concurrently

WINDOW_MS = 2_000
WINDOW_KEY = (*SERIES_KEYS, "window_ms")
N_FOLDS = 4

_EXAMPLES_PER_TASK = 200_000
_MIN_TASKS = 4


def activity_windows(samples: DataFrame, min_samples: int = 8) -> DataFrame:
    """Return one row per sensor and `WINDOW_KEY`, with n_samples and a `features` array."""
    # The collected list is bounded: a window has at most one sample per millisecond.
    magnitudes = F.sort_array(F.collect_list("magnitude")).alias("magnitudes")
    windows = compute_window_features(
        samples, WINDOW_MS, WINDOW_MS, min_samples, [magnitudes]
    )
    features = F.array(*_feature_columns().values()).alias("features")
    return windows.select("sensor", *WINDOW_KEY, "n_samples", features)


def _feature_columns() -> dict[str, Column]:
    """Build the per-window features. Magnitudes are log-scaled, so differences represent ratios."""

    def log_scale(value: Column) -> Column:
        return F.log(F.abs(value) + 0.01)

    def quartile(q: int) -> Column:
        rank = (F.col("n_samples") - 1) * q / 4
        low, high = (
            F.get("magnitudes", index.cast("int"))
            for index in (F.floor(rank), F.ceil(rank))
        )
        return low + (high - low) * (rank % 1)

    mean = F.col("mean_mag")
    log_std = log_scale(F.col("std_mag"))
    log_change = log_scale(F.zeroifnull("mean_change"))
    # The more the direction varies, the further the mean vector's norm falls below the mean magnitude.
    log_rotation = F.log(
        F.abs(mean - euclidean_length(*(F.col(f"mean_{a}") for a in AXES))) + 1e-4
    )
    return {
        "sensor": F.array_position(F.lit(list(SENSORS)), F.col("sensor")),
        "level": log_scale(mean),
        "spread": log_std,
        "spread without knocks": log_scale(quartile(3) - quartile(1)),
        "change": log_change,
        "peak": log_scale(F.col("max_mag") - mean),
        "turning": log_rotation,
        "turning per variance": log_rotation - 2 * log_std,
        "roughness per sample": log_change - log_std,
        "roughness per window": log_change - log_std + F.log("n_samples"),
    }


def assign_fold(user_id: Column) -> Column:
    """Assign each user a deterministic fold, so no user is in both the training and test sets."""
    return (F.crc32(user_id.cast("binary")) % N_FOLDS).cast("int")


def fit(windows: DataFrame, max_depth: int = 6) -> PipelineModel:
    """Train on the `activity_windows` rows with a `label`. Return an empty model if there are none.

    The forest's sampling depends on partitioning and row order. Both are derived from the data
    alone, so the same examples produce the same model on any cluster.
    """
    examples = windows.filter(F.col("label").isNotNull())
    n_examples = examples.count()
    if n_examples == 0:
        return PipelineModel([])
    n_partitions = max(_MIN_TASKS, math.ceil(n_examples / _EXAMPLES_PER_TASK))
    training_df = (
        examples.repartition(n_partitions, *WINDOW_KEY)
        .sortWithinPartitions("window_ms", *SERIES_KEYS, "sensor")
        .select("label", array_to_vector(F.col("features")).alias("_vector"))
    )
    # One class per label. The extra class for unseen labels also allows training on a single activity.
    activities = sorted(
        row.label for row in examples.select("label").distinct().collect()
    )
    indexer = StringIndexerModel.from_labels(
        activities, "label", "_class", handleInvalid="keep"
    )
    forest = RandomForestClassifier(
        featuresCol="_vector",
        labelCol="_class",
        numTrees=20,
        maxDepth=max_depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
        seed=1,
    )
    with cached(training_df):
        # Copy to drop the training summary, which references the session and cannot be serialised.
        return Pipeline(stages=[indexer, forest]).fit(training_df).copy()


def get_activity_labels(model: PipelineModel) -> list[str]:
    """Return the model's activity labels, in the same order as its probabilities."""
    return list(model.stages[0].labelsArray[0]) if model.stages else []


def most_likely_activity(probabilities: Column, activities: list[str]) -> Column:
    """Return the activity with the highest probability, or null if `activities` is empty."""
    position = F.array_position(probabilities, F.array_max(probabilities)).cast("int")
    return F.get(F.lit(activities).cast("array<string>"), position - 1)


def predict(model: PipelineModel, windows: DataFrame) -> DataFrame:
    """Add `probabilities`, in `get_activity_labels(model)` order, and the `predicted` activity."""
    activities = get_activity_labels(model)
    scored = windows
    probabilities = F.array().cast("array<double>")
    if activities:
        vectors = windows.withColumn("_vector", array_to_vector(F.col("features")))
        scored = model.stages[-1].transform(vectors)
        probabilities = F.slice(
            vector_to_array(F.col("probability")), 1, len(activities)
        )
    return scored.select(
        *windows.columns, probabilities.alias("probabilities")
    ).withColumn("predicted", most_likely_activity(F.col("probabilities"), activities))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled window count, correct prediction count and accuracy."""
    counts = predictions.agg(
        F.count("label").alias("n_labelled"),
        F.count_if(F.col("label") == F.col("predicted")).alias("n_correct"),
    )
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n_labelled"))


def cross_validate(windows: DataFrame) -> DataFrame:
    """Return the out-of-fold confusion matrix as (fold, label, predicted, n_windows) rows.

    Checkpoint `windows` first, as it is scanned several times per fold. Folds train concurrently.
    """
    labelled = windows.dropna(subset="label").withColumn(
        "fold", assign_fold(F.col("user_id"))
    )

    def predict_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        return predict(fit(labelled.filter(~is_held_out)), labelled.filter(is_held_out))

    fold_jobs = [partial(predict_fold, fold) for fold in range(N_FOLDS)]
    predictions = reduce(
        DataFrame.unionByName, run_concurrently(windows.sparkSession, fold_jobs)
    )
    return predictions.groupBy("fold", "label", "predicted").agg(
        F.count("*").alias("n_windows")
    )


def scores_per_label(confusion_matrix: DataFrame) -> DataFrame:
    """Return the counts needed to compute recall and precision for each fold and label."""
    n_windows = F.col("n_windows")
    is_actual = F.col("role") == 0
    return (
        confusion_matrix.select(
            "*", F.posexplode(F.array("label", "predicted")).alias("role", "activity")
        )
        .groupBy("fold", "activity")
        .agg(
            F.sum(F.when(is_actual, n_windows)).alias("n_windows"),
            F.sum(
                F.when(is_actual & F.expr("label = predicted"), n_windows).otherwise(0)
            ).alias("n_correct"),
            F.sum(F.when(~is_actual, n_windows).otherwise(0)).alias("n_predicted"),
        )
        .filter(n_windows > 0)
        .withColumnRenamed("activity", "label")
    )
