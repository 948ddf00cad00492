"""Tests for step counting and posture classification on synthetic signals with known results."""

import math
import statistics
from collections import Counter

import pytest

from sensorloom.plans import signals
from tests.compare import assert_same_rows
from tests.tables import load, make_reading, write_tables


@pytest.mark.parametrize("interval_ms", [20, 200])
def test_step_counts_ignore_low_frequency_and_low_amplitude(
    spark, tmp_path, interval_ms
):
    waveforms = {"walker": (2.0, 2.5), "swaying": (0.5, 2.5), "trembling": (2.0, 0.2)}
    samples = [
        (user, ts, amplitude * math.sin(2 * math.pi * freq_hz * ts / 1000))
        for user, (freq_hz, amplitude) in waveforms.items()
        for ts in range(0, 60_000, interval_ms)
    ]
    rows = [
        make_reading(n, u, ts, vals=[0.0, 9.8 + accel, 0.0])
        for n, (u, ts, accel) in enumerate(samples)
    ]
    counts_df = signals.step_counts(spark, write_tables(tmp_path, accelerometer=rows))
    expected = [("walker", "s", 60_000, 60_000, 120, 120.0)]
    expected += [(user, "s", 60_000, 0, 0, None) for user in ("swaying", "trembling")]
    assert_same_rows(counts_df, expected)


def test_classifies_posture_from_gravity_vector(spark, tmp_path):
    vectors_by_posture = {
        "face_up": [(0, 1, 9.7), (3, 0, 9)],
        "face_down": [(0, 0, -9.8)],
        "upright": [(0, 9.8, 0)],
        "upside_down": [(1, -9.7, 1)],
        "sideways": [(9.8, 0, 0), (-9.8, 0, 0)],
        "tilted": [(0, 7, 7), (0, 0, 0)],
    }
    vectors = [vector for group in vectors_by_posture.values() for vector in group]
    rows = [
        make_reading(n, "a", 1000 * n, vals=list(vector))
        for n, vector in enumerate(vectors)
    ]
    postures_df = signals.phone_postures(
        spark, write_tables(tmp_path, accelerometer=rows)
    )
    assert_same_rows(
        postures_df,
        [("a", "s", name, len(group)) for name, group in vectors_by_posture.items()],
    )


def test_step_counts_approximate_pedometer_counts(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pedometer_steps = Counter()
    for entry in set(load(data_dir, "pedometer_counts")):
        pedometer_steps[entry.user_id, entry.session_id or ""] += max(
            entry.steps or 0, 0
        )
    estimates = signals.step_counts(spark, data_dir).collect()
    actual, expected = zip(
        *(
            (r.n_steps, pedometer_steps[r[:2]])
            for r in estimates
            if r[:2] in pedometer_steps
        )
    )
    assert statistics.correlation(actual, expected) > 0.9
    assert sum(actual) == pytest.approx(sum(expected), rel=0.3)
