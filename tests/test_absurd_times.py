"""Tests that device timestamps at the bigint limits neither fail jobs nor affect other users."""

from itertools import product

import pytest

from sensorloom.plans import activity, display, live, recordings, signals, stats, timing
from sensorloom.schemas import SENSORS
from tests.compare import assert_same_rows, run_sql
from tests.odd_data import LABELLED_AT, generate_edge_case_tables
from tests.tables import T0, make_reading, write_tables
from tests.test_jobs_against_sql import SQL_BY_JOB

# The bigint maximum and minimum, and a timestamp in nanoseconds instead of milliseconds.
OUT_OF_RANGE_TIMESTAMPS = (2**63 - 1, -(2**63), T0 * 1_000_000)


@pytest.fixture(scope="module")
def absurd_dir(tmp_path_factory):
    tables = generate_edge_case_tables()
    for sensor in SENSORS:
        vals = [5.0] if sensor == "light" else [1.0, 2.0, 2.0]
        tables[sensor] += [
            make_reading(
                2**63 - 1 - n,
                "absurd",
                n,
                time_ms=time_ms,
                session_id=session,
                vals=vals,
            )
            for n, (time_ms, session) in enumerate(
                product(OUT_OF_RANGE_TIMESTAMPS, ("one", "two"))
            )
        ]
    max_ms, min_ms, _ = OUT_OF_RANGE_TIMESTAMPS
    tables["activity_labels"] += [
        (-9, "absurd", "one", min_ms, max_ms, "resting", LABELLED_AT)
    ]
    return write_tables(tmp_path_factory.mktemp("absurd"), **tables)


@pytest.mark.parametrize(
    "job",
    [
        display.display_downsample,
        live.stream_motion_pairs,
        live.stream_motion_windows,
        recordings.overlapping_sessions,
        signals.align_sensors,
        signals.dominant_frequency,
        signals.light_exposure,
        signals.motion_window_features,
        signals.movement_episodes,
        signals.phone_postures,
        signals.resample_acceleration,
        signals.stuck_sensor_runs,
        stats.device_time_stats,
        stats.session_stats,
        timing.clock_drift,
        timing.late_readings,
        timing.sensor_dropouts,
    ],
)
def test_extreme_timestamps_do_not_affect_other_users(spark, absurd_dir, odd_dir, job):
    other_user_rows = [
        row for row in job(spark, absurd_dir).collect() if row.user_id != "absurd"
    ]
    assert_same_rows(other_user_rows, run_sql(SQL_BY_JOB[job], odd_dir)[1])


@pytest.mark.parametrize(
    "job",
    [
        activity.engagement_detection,
        activity.stream_activity_recognition,
        signals.gravity_separation,
        timing.delivery_lag_percentiles,
    ],
)
def test_jobs_complete_with_extreme_timestamps(spark, absurd_dir, job):
    assert job(spark, absurd_dir).collect()
