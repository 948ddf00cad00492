"""Tests that sketch estimates stay within their error bounds of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from sensorloom.operators.sketches import PERCENTS
from sensorloom.plans import usage
from tests.tables import load_readings, make_reading, write_tables


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write far more distinct users than any sketch holds, with heavy hitters last in one feed."""
    rng = random.Random(0)
    users = (
        [f"u{n}" for n in range(58_500)]
        + [""] * 601
        + ["heavy"] * 600
        + ["light"] * 299
    )
    rows = [
        make_reading(
            seq, user, seq * 3_000, vals=[rng.gauss(0, 1), rng.expovariate(1), 9.8]
        )
        for seq, user in enumerate(users)
    ]
    input_dir = tmp_path_factory.mktemp("crowd")
    return write_tables(
        input_dir, gyroscope=rows, accelerometer=rng.sample(rows, len(rows))
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir", "crowd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = defaultdict(set)
    for row in load_readings(data_dir):
        if row.user_id is not None and row.time_ms is not None:
            day = f"{datetime.fromtimestamp(row.arrival_ms // 1000, UTC):%Y-%m-%d}"
            for key in (
                (row.sensor, day),
                (row.sensor, "all"),
                ("all", day),
                ("all", "all"),
            ):
                exact[key].add((row.user_id, row.session_id))
    estimates = usage.approx_active_users(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for sensor, period, approx_users, approx_sessions in estimates:
        user_sessions = exact[sensor, period]
        assert approx_users == pytest.approx(
            len({user for user, _ in user_sessions}), rel=0.05
        )
        assert approx_sessions == pytest.approx(len(user_sessions), rel=0.05)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = defaultdict(list)
    for row in load_readings(data_dir):
        if len(row.vals or []) == (1 if row.sensor == "light" else 3):
            for axis, value in enumerate(row.vals):
                if value is not None and math.isfinite(value):
                    exact[row.sensor, axis].append(value)
    estimates = sorted(usage.approx_value_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in estimates] == [
        (*k, pct) for k in sorted(exact) for pct in PERCENTS
    ]
    assert estimates == sorted(
        estimates, key=lambda row: (row.sensor, row.axis, row.estimate)
    )
    for sensor, axis, pct, n, estimate in estimates:
        values = sorted(exact[sensor, axis])
        rank_tolerance = n / 1000 + 1
        assert n == len(values) and estimate in values
        assert bisect_left(values, estimate) - rank_tolerance <= n * pct / 100
        assert bisect_right(values, estimate) + rank_tolerance >= n * pct / 100


def test_finds_all_heavy_hitters_and_excludes_infrequent_users(spark, data_dir):
    keys = [
        (r.sensor, r.user_id) for r in load_readings(data_dir) if r.user_id is not None
    ]
    exact_counts = Counter(keys)
    feed_counts = Counter(sensor for sensor, _ in keys)
    estimates = usage.approx_heavy_users(spark, data_dir).collect()
    heavy_hitters = {
        key for key, n in exact_counts.items() if n >= 0.01 * feed_counts[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in estimates}
    for sensor, user_id, approx_rows, feed_rows in estimates:
        assert feed_rows == feed_counts[sensor]
        assert exact_counts[sensor, user_id] >= 0.005 * feed_rows
        assert abs(approx_rows - exact_counts[sensor, user_id]) <= 0.005 * feed_rows
