"""Jobs for activity recognition and engagement scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators import activity, clusters, timeline
from sensorloom.operators.labels import with_labels
from sensorloom.operators.samples import motion_samples
from sensorloom.session import checkpoint_frame
from sensorloom.sources.inputs import read_input, read_readings
from sensorloom.sources.models import load_model, save_model
from sensorloom.sources.tables import get_job_dataset, save
from sensorloom.streaming import outputs
from sensorloom.streaming.replay import replay_feeds


def train_activity_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the accelerometer model on three quarters of the users and predict for the rest.

    Predictions use the model reloaded from the `model` directory. The `accuracy` table in the
    same output directory reports how many of them match the labels.
    """
    out = get_job_dataset(spark, out_dir)
    windows = _build_labelled_accelerometer_windows(spark, data_dir)
    is_holdout = activity.assign_fold(F.col("user_id")) == 0
    save_model(spark, activity.fit(windows.filter(~is_holdout)), out / "model")

    scored_windows = activity.predict(
        load_model(spark, out / "model"), windows.filter(is_holdout)
    )
    output_cols = *activity.WINDOW_KEY, "label", "predicted"
    predictions = save(scored_windows.select(*output_cols), out / "predictions")
    save(activity.accuracy(predictions), out / "accuracy")
    return predictions


def activity_cross_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute per-activity metrics on unseen users with four-fold cross-validation.

    The confusion matrix is written to the `confusion` table.
    """
    confusion = activity.cross_validate(
        _build_labelled_accelerometer_windows(spark, data_dir)
    )
    return activity.scores_per_label(
        save(confusion, get_job_dataset(spark, out_dir) / "confusion")
    )


def stream_activity_recognition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the accelerometer feed through the saved model into the `activities` table.

    Late samples update their window. If `out_dir` has no model yet, one is first trained on all
    labels; the stream itself never reads them.
    """
    out = get_job_dataset(spark, out_dir)
    model = load_model(spark, out / "model")
    if model is None:
        trained_model = activity.fit(
            _build_labelled_accelerometer_windows(spark, data_dir)
        )
        save_model(spark, trained_model, out / "model")
        model = load_model(spark, out / "model")

    replay = replay_feeds(spark, data_dir, out, ["accelerometer"])
    flow = outputs.activities(
        replay.readings(), out / "activities", out / "samples", model
    )
    return replay.run(flow)


def motion_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster linear acceleration windows into five movement levels, lowest intensity first.

    No labels are needed. Windows are written to `clusters` and centroids to `cluster_centres`.
    """
    out = get_job_dataset(spark, out_dir)
    samples = motion_samples(read_readings(spark, data_dir, ["linear_acceleration"]))
    points = checkpoint_frame(clusters.movement_points(samples))
    assignments = save(
        clusters.with_clusters(points, clusters.fit_centroids(points)), out / "clusters"
    )
    by_cluster = assignments.groupBy(
        "cluster_no", "centre_intensity", "centre_variation"
    )
    save(by_cluster.agg(F.count("*").alias("n_windows")), out / "cluster_centres")
    return assignments


def activity_timeline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each user's activity timeline from the available sensors and write it to `episodes`.

    A single model is trained on the labelled windows of all four sensors. Episodes do not span
    recordings, so data from two phones that share a user ID is never merged.
    """
    windows = _label_windows(
        spark, data_dir, timeline.build_sensor_windows(read_readings(spark, data_dir))
    )
    episodes = timeline.episodes(activity.fit(windows, max_depth=8), windows)
    return save(episodes, get_job_dataset(spark, out_dir) / "episodes")


def engagement_detection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each recording from 0 to 1 for how engaged its user was with the phone.

    The score combines the `activity_timeline`, light and recording behaviour. There is no ground
    truth for engagement, so it is a heuristic index with explicit weights. The score and its
    components are written to the `engagement` table.
    """
    out = get_job_dataset(spark, out_dir)
    episodes = activity_timeline(spark, data_dir, out.location)
    return save(
        timeline.engagement(read_readings(spark, data_dir), episodes),
        out / "engagement",
    )


def _label_windows(spark: SparkSession, data_dir: str, windows: DataFrame) -> DataFrame:
    labels = read_input(spark, data_dir, "activity_labels")
    return checkpoint_frame(
        with_labels(checkpoint_frame(windows), labels, activity.WINDOW_MS)
    )


def _build_labelled_accelerometer_windows(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    samples = motion_samples(read_readings(spark, data_dir, ["accelerometer"]))
    return _label_windows(spark, data_dir, activity.activity_windows(samples))
