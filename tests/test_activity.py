"""Tests for activity recognition, clustering, the activity timeline and engagement scoring."""

import math
import random
import zlib
from collections import Counter
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from sensorloom.operators import activity as recognition
from sensorloom.operators import clusters, timeline
from sensorloom.operators.labels import with_labels
from sensorloom.operators.samples import motion_samples
from sensorloom.plans import activity
from sensorloom.session import checkpoint_frame, settings_applied
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.inputs import read_input, read_readings
from sensorloom.sources.models import load_model
from tests import models
from tests.compare import assert_same_rows, collect_rows
from tests.faults import crash_at
from tests.tables import T0, frame, load, load_readings, make_reading, write_tables


@pytest.fixture(scope="module")
def study_dir(data_root):
    """Return the path of a sample dataset with enough labelled windows to measure accuracy."""
    return str(data_root / "sf0.01")


def fold(user_id):
    return zlib.crc32(user_id.encode()) % 4


def label(label_id, user_id, start_ms, end_ms, name):
    labelled_at = datetime(2024, 4, 1, tzinfo=UTC)
    return label_id, user_id, "s", T0 + start_ms, T0 + end_ms, name, labelled_at


def test_held_out_windows_keep_labels_and_get_predictions_from_training_classes(
    spark, data_dir
):
    labels = models.compute_window_labels(data_dir)
    train_classes = {name for key, name in labels.items() if name and fold(key[0])} or {
        None
    }
    predictions = activity.train_activity_classifier(spark, data_dir)
    expected = [(*key, name) for key, name in labels.items() if fold(key[0]) == 0]
    assert_same_rows(predictions.drop("predicted"), expected)
    assert {row.predicted for row in predictions.collect()} <= train_classes


def test_labels_must_cover_a_window_and_agree(spark, odd_dir):
    samples = motion_samples(read_readings(spark, odd_dir, ["accelerometer"]))
    labels = read_input(spark, odd_dir, "activity_labels")
    labelled = with_labels(recognition.activity_windows(samples), labels, 2000)
    expected = [
        (*key, name) for key, name in models.compute_window_labels(odd_dir).items()
    ]
    assert {row[-1] for row in expected} == {None, "walking", "resting"}
    assert_same_rows(labelled.select(*recognition.WINDOW_KEY, "label"), expected)


def test_held_out_accuracy_without_label_leakage(spark, study_dir, tmp_path):
    predictions = activity.train_activity_classifier(
        spark, study_dir, str(tmp_path / "out")
    )
    is_correct = [
        row.label == row.predicted for row in predictions.collect() if row.label
    ]
    metrics = spark.read.parquet(str(tmp_path / "out" / "accuracy" / "v1")).first()
    assert metrics.accuracy == sum(is_correct) / len(is_correct) > 0.8

    train_labels = [
        r for r in load(study_dir, "activity_labels") if r.user_id and fold(r.user_id)
    ]
    reversed_rows = load(study_dir, "accelerometer")[::-1]
    masked_dir = write_tables(
        tmp_path / "blind", accelerometer=reversed_rows, activity_labels=train_labels
    )
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "3"}):
        masked_predictions = activity.train_activity_classifier(spark, masked_dir)
    assert_same_rows(masked_predictions.drop("label"), predictions.drop("label"))


def test_trains_on_single_labelled_window(spark, tmp_path):
    users = {fold(user): user for user in map(str, range(20))}
    rows = [
        make_reading(20 * f + n, users[f], 100 * n) for f in (0, 1) for n in range(20)
    ]
    labels = [label(1, users[1], 0, 2000, "Resting ")]
    data_dir = write_tables(tmp_path, accelerometer=rows, activity_labels=labels)
    predictions = activity.train_activity_classifier(spark, data_dir)
    assert_same_rows(predictions, [(users[0], "s", T0, None, "resting")])
    assert_same_rows(
        activity.activity_cross_validation(spark, data_dir), [(1, "resting", 1, 0, 0)]
    )


def test_newly_fitted_model_predicts_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    columns = "sensor string, user_id string, session_id string, window_ms long"
    rows = [("light", "a", "s", 0, [1.0], "resting")]
    windows = frame(spark, rows, f"{columns}, features array<double>, label string")
    predictions = recognition.predict(recognition.fit(windows), windows.repartition(2))
    assert_same_rows(predictions.select("predicted"), [("resting",)])


def test_keeps_all_classes_with_high_cardinality_labels(spark):
    rows = [
        ("light", "a", "s", n, [float(n % 2)], ("even", "odd")[n % 2])
        for n in range(80)
    ]
    rows += [("light", "b", "s", n, [2.0], f"typo {n % 150}") for n in range(1_500)]
    rows += [("light", "a", "t", n, [3.0], "the rarest") for n in range(9)]
    columns = "sensor string, user_id string, session_id string, window_ms long"
    windows = frame(spark, rows, f"{columns}, features array<double>, label string")
    model = recognition.fit(windows)
    assert recognition.get_activity_labels(model) == sorted({row[-1] for row in rows})
    predictions = recognition.predict(model, windows).collect()
    assert all(row.predicted for row in predictions)
    assert all(row.predicted == row.label for row in predictions if row.user_id == "a")


def test_cross_validation_beats_majority_class_baseline(spark, study_dir, tmp_path):
    labels = models.compute_window_labels(study_dir)
    window_counts = Counter(
        (fold(key[0]), name) for key, name in labels.items() if name
    )
    scores = activity.activity_cross_validation(
        spark, study_dir, str(tmp_path)
    ).collect()
    assert {(row.fold, row.label): row.n_windows for row in scores} == window_counts
    majority_count = max(Counter(filter(None, labels.values())).values())
    assert (
        sum(row.n_correct for row in scores)
        > majority_count + 0.4 * window_counts.total()
    )

    confusion = spark.read.parquet(str(tmp_path / "confusion" / "v1")).collect()
    for row in scores:
        column = [
            c for c in confusion if (c.fold, c.predicted) == (row.fold, row.label)
        ]
        assert row.n_predicted == sum(c.n_windows for c in column)
        assert row.n_correct == sum(c.n_windows for c in column if c.label == row.label)


def test_final_streaming_predictions_match_batch(spark, data_dir, tmp_path):
    streamed = activity.stream_activity_recognition(spark, data_dir, str(tmp_path))
    sample_counts = [
        (*key, len(m)) for key, m in models.windows(data_dir, "accelerometer").items()
    ]
    assert_same_rows(streamed.drop("activity"), sample_counts)

    model = load_model(spark, Dataset(str(tmp_path / "model")))
    samples = motion_samples(read_readings(spark, data_dir, ["accelerometer"]))
    batch = recognition.predict(model, recognition.activity_windows(samples))
    assert_same_rows(
        streamed, batch.select(*recognition.WINDOW_KEY, "n_samples", "predicted")
    )


def test_late_samples_update_window_after_crash_recovery(spark, tmp_path):
    rows = [make_reading(n, "a", 50 * n, arrival_ms=T0 + n * 10**7) for n in range(30)]
    data_dir = write_tables(tmp_path, accelerometer=rows)
    with crash_at("activities/b1"):
        activity.stream_activity_recognition(spark, data_dir, str(tmp_path / "out"))
    streamed = activity.stream_activity_recognition(
        spark, data_dir, str(tmp_path / "out")
    )
    assert_same_rows(streamed, [("a", "s", T0, 30, None)])
    assert not (tmp_path / "out/replay/checkpoints/main/state").exists()


def test_k_means_converges_with_low_inertia(spark, data_dir):
    result = activity.motion_clusters(spark, data_dir)
    expected = [
        (*key, math.log(0.01 + np.mean(m)), math.log(0.01 + np.std(m)))
        for key, m in models.windows(data_dir, "linear_acceleration").items()
    ]
    rows = sorted(collect_rows(result), key=lambda row: row[3])
    assert_same_rows([row[:5] for row in rows], expected)
    assert sorted(collect_rows(activity.motion_clusters(spark, data_dir))) == sorted(
        rows
    )

    centroids = sorted({row[6:] for row in rows})
    assert len(centroids) == min(5, len({row[3:5] for row in rows}))
    for row in rows:
        assert (
            centroids[row[5]]
            == row[6:]
            == min(centroids, key=lambda c: math.dist(c, row[3:5]))
        )
    for centroid in centroids:
        assert (
            math.dist(
                centroid, np.mean([r[3:5] for r in rows if r[6:] == centroid], axis=0)
            )
            < 0.01
        )
    quintiles = [
        part for part in np.array_split([row[3:5] for row in rows], 5) if len(part)
    ]
    baseline_inertia = sum(
        ((part - part.mean(axis=0)) ** 2).sum() for part in quintiles
    )
    assert (
        sum(math.dist(row[3:5], row[6:]) ** 2 for row in rows) <= 1.5 * baseline_inertia
    )


@pytest.mark.parametrize("n_distinct", [1, 3, 5, 6])
def test_no_empty_clusters_when_most_points_are_duplicates(spark, n_distinct):
    rows = [(0.1, 0.1)] * 50 + [(0.1, 0.1 + n / 1000) for n in range(n_distinct)]
    points = frame(spark, rows, "intensity double, variation double")
    assigned = clusters.with_clusters(points, clusters.fit_centroids(points))
    assert {row.cluster_no for row in assigned.collect()} == set(
        range(min(5, n_distinct))
    )


def test_timeline_is_accurate_for_held_out_users_even_with_missing_sensor(
    spark, study_dir
):
    labels = read_input(spark, study_dir, "activity_labels")
    windows = timeline.build_sensor_windows(read_readings(spark, study_dir))
    windows = checkpoint_frame(with_labels(windows, labels, 2000))
    held_out = recognition.assign_fold(F.col("user_id")) == 0
    model = recognition.fit(windows.filter(~held_out), max_depth=8)
    window_labels = models.compute_window_labels(study_dir)
    true_labels = {
        key: name for key, name in window_labels.items() if name and fold(key[0]) == 0
    }

    for missing_sensor, min_accuracy in (("nothing", 0.85), ("accelerometer", 0.75)):
        episodes = timeline.episodes(
            model, windows.filter(held_out & (F.col("sensor") != missing_sensor))
        )
        predicted = {
            (e.user_id, e.session_id, start): e.activity
            for e in episodes.collect()
            for start in range(e.start_ms, e.end_ms, 2000)
        }
        assert sum(
            predicted.get(key) == name for key, name in true_labels.items()
        ) > min_accuracy * len(true_labels)


@pytest.fixture(scope="module")
def staged_dir(tmp_path_factory):
    """Write synthetic recordings: one user with two labelled activities, two unlabelled users."""
    rng, motion, light = random.Random(0), [], []
    activity_patterns = {
        "teacher": "r" * 30 + "h" * 30,
        "busy": "h" * 12 + "r" + "h" * 12 + "   " + "h" * 12,
        "away": "r" * 10 + " " * 20 + "r" * 10,
    }
    for user, pattern in activity_patterns.items():
        for offset_ms in range(0, 2000 * len(pattern), 100):
            if stddev := {"r": 0.02, "h": 0.6}.get(pattern[offset_ms // 2000]):
                vals = [rng.gauss(mean, stddev) for mean in (0, 0, 9.8)]
                motion.append(make_reading(len(motion), user, offset_ms, vals=vals))
                light.append(
                    make_reading(
                        len(light),
                        user,
                        offset_ms,
                        vals=[0.0 if user == "away" else 300.0],
                    )
                )
    labels = [
        label(1, "teacher", 0, 60_000, "resting"),
        label(2, "teacher", 60_000, 120_000, "handling"),
    ]
    data_dir = tmp_path_factory.mktemp("staged")
    return write_tables(
        data_dir, accelerometer=motion, light=light, activity_labels=labels
    )


def test_episodes_merge_only_across_brief_activity_changes_and_short_gaps(
    spark, staged_dir
):
    episodes = activity.activity_timeline(spark, staged_dir).filter(
        "user_id <> 'teacher'"
    )
    expected = [
        ("busy", T0, T0 + 80_000, "handling"),
        ("away", T0, T0 + 20_000, "resting"),
        ("away", T0 + 60_000, T0 + 80_000, "resting"),
    ]
    assert_same_rows(
        episodes.select("user_id", "start_ms", "end_ms", "activity"), expected
    )


def test_engagement_is_higher_for_handling_in_light_than_resting_in_dark(
    spark, staged_dir
):
    rows = activity.engagement_detection(spark, staged_dir).collect()
    scores = {row.user_id: row for row in rows}
    assert (
        scores["busy"].engagement
        > scores["teacher"].engagement
        > scores["away"].engagement
    )
    assert (scores["busy"].level, scores["away"].level) == ("high", "low")
    assert (scores["away"].visibility, scores["away"].continuity) == (0.0, 0.5)
    assert scores["away"].evidence == pytest.approx(1)


def test_episodes_of_a_recording_never_overlap(spark, data_dir):
    episodes = sorted(activity.activity_timeline(spark, data_dir).collect())
    assert all(e.start_ms < e.end_ms and e.activity for e in episodes)
    assert all(a[:2] != b[:2] or a.end_ms <= b.start_ms for a, b in pairwise(episodes))


def test_every_recording_gets_one_score_between_zero_and_one(spark, data_dir):
    scores = activity.engagement_detection(spark, data_dir).collect()
    records = [r for r in load_readings(data_dir) if None not in (r.user_id, r.time_ms)]
    assert sorted(row[:2] for row in scores) == sorted(
        {(r.user_id, r.session_id) for r in records}
    )
    assert all(0 <= row.engagement <= 1 for row in scores)
