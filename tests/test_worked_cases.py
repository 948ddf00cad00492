"""Small test cases with hand-computed expected results, independent of the reference SQL."""

from datetime import date

from sensorloom.plans import bursts, signals, state, usage
from tests.compare import assert_same_rows
from tests.odd_data import DAY_MS
from tests.tables import T0, make_reading, write_tables

HOUR_MS = 3_600_000


def make_user_readings(*events):
    return [
        make_reading(seq, user_id, offset)
        for seq, (user_id, offset) in enumerate(events)
    ]


def test_retention_cohorts_start_on_monday_and_include_inactive_weeks(spark, tmp_path):
    rows = make_user_readings(
        ("a", 0), ("b", 7 * DAY_MS - 1), ("c", 7 * DAY_MS), (None, 30 * DAY_MS)
    )
    rows += [make_reading(9, "a", 14 * DAY_MS, time_ms=None)]
    first_week = date(2024, 3, 4)
    second_week = date(2024, 3, 11)
    expected = [
        (first_week, 0, 2, 2, 1.0),
        (first_week, 1, 2, 0, 0.0),
        (first_week, 2, 2, 1, 0.5),
    ]
    expected += [(second_week, 0, 1, 1, 1.0), (second_week, 1, 1, 0, 0.0)]
    assert_same_rows(
        usage.retention_cohorts(spark, write_tables(tmp_path, light=rows)), expected
    )


def test_daily_active_users_includes_inactive_days_and_uses_seven_day_window(
    spark, tmp_path
):
    rows = make_user_readings(
        ("a", 0), ("a", DAY_MS - 1), ("A", DAY_MS), ("", DAY_MS), ("", 8 * DAY_MS)
    )
    counts = [
        (1, 1, 1, 1),
        (2, 2, 3, 3),
        *[(0, 0, 3, 3)] * 5,
        (0, 0, 3, 2),
        (1, 0, 3, 1),
    ]
    expected = [(date(2024, 3, 4 + i), *row) for i, row in enumerate(counts)]
    assert_same_rows(
        usage.daily_active_users(spark, write_tables(tmp_path, light=rows)), expected
    )


def test_bursts_overlapping_by_one_millisecond_are_concurrent(spark, tmp_path):
    rows = make_user_readings(
        *[
            ("a", offset)
            for offset in (HOUR_MS - 3_000, HOUR_MS + 1_000, HOUR_MS + 6_000)
        ],
        *[("b", offset) for offset in (5, HOUR_MS + 1_000, HOUR_MS + 2_000)],
        ("c", 3 * HOUR_MS),
    )
    expected = [
        (0, 2, 1, 5),
        (HOUR_MS, 3, 2, HOUR_MS + 1_000),
        (3 * HOUR_MS, 1, 1, 3 * HOUR_MS),
    ]
    actual_df = bursts.concurrent_bursts(spark, write_tables(tmp_path, light=rows))
    assert_same_rows(
        actual_df,
        [
            (T0 + hour, count, peak, T0 + offset)
            for hour, count, peak, offset in expected
        ],
    )


def test_changelog_audit_assigns_each_verdict(spark, tmp_path):
    # The decimal comma and the broken entries are deliberate corruptions.
    changelog = [
        ("start", 1, "000.00", 1_000),
        ("step", 2, "000.51", 1_505),
        ("replay", 2, "000.51", 1_505),
        ("step", 3, "005.52", 6_504),
        ("broken", 5, "005.62", 6_604),
        ("broken", 6, "005.74", 6_704),
        ("reset", 0, "000.00", 11_704),
        ("broken", 1, "005.00", 16_704),
        ("unusable", 2, "005,10", 16_804),
        ("start", 3, "005.20", 16_904),
    ]
    rows = [
        (2 * i, "a", (count, elapsed, "", time_ms, ""))
        for i, (_, count, elapsed, time_ms) in enumerate(changelog)
    ]
    data_dir = write_tables(tmp_path, state_changelog=[*rows, (3, "b", None)])
    expected = [(2 * i, "a", entry[0]) for i, entry in enumerate(changelog)] + [
        (3, "b", "deleted")
    ]
    assert_same_rows(state.state_changelog_audit(spark, data_dir), expected)


def test_sensor_alignment_ignores_future_and_stale_readings(spark, tmp_path):
    gyroscope_rows = [
        make_reading(2, "a", 100, vals=[2.0]),
        make_reading(1, "a", 100, vals=[1.0]),
    ]
    data_dir = write_tables(
        tmp_path,
        accelerometer=make_user_readings(
            *[("a", offset) for offset in (99, 100, 600, 601, 5_001)]
        ),
        gyroscope=[*gyroscope_rows, make_reading(3, "a", 601, session_id="other")],
        light=[
            make_reading(1, "a", 0, vals=[7.0]),
            make_reading(2, "a", 600, vals=None),
        ],
    )
    expected = [
        (99, None, [7.0]),
        (100, [1.0], [7.0]),
        (600, [1.0], [7.0]),
        (601, None, [7.0]),
    ]
    expected += [(5_001, None, None)]
    aligned_df = signals.align_sensors(spark, data_dir).select(
        "time_ms", "gyro_vals", "light_vals"
    )
    assert_same_rows(
        aligned_df, [(T0 + offset, *sensor_vals) for offset, *sensor_vals in expected]
    )


def test_resampling_interpolates_only_gaps_up_to_one_second(spark, tmp_path):
    samples = [(50, 0.0), (250, 4.0), (300, 10.0), (1_300, 0.0), (2_301, 9.0)]
    rows = [
        make_reading(seq, "a", offset, vals=[x, 1.0, -x])
        for seq, (offset, x) in enumerate(samples)
    ]
    expected = [
        (100, 1.0, True),
        (200, 3.0, True),
        (300, 10.0, False),
        (1_300, 0.0, False),
    ]
    expected += [(300 + 100 * i, 10.0 - i, True) for i in range(1, 10)]
    actual_df = signals.resample_acceleration(
        spark, write_tables(tmp_path, accelerometer=rows)
    )
    assert_same_rows(
        actual_df,
        [
            ("a", "s", T0 + offset, x, 1.0, -x, interpolated)
            for offset, x, interpolated in expected
        ],
    )
