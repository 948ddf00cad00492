"""Tests with groups that are larger, longer or more connected than those in the shared tables."""

import random
import statistics
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorloom.functions.slopes import median_slope
from sensorloom.operators import repeats
from sensorloom.plans import recordings, roster, signals
from tests import models
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import evaluate_column_function, make_reading, write_tables


def test_roster_spanning_multiple_blocks_matches_sql(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        make_reading(seq, f"u{rng.randrange(400)}", rng.randrange(50) * 10**6)
        for seq in range(900)
    ]
    data_dir = write_tables(tmp_path, light=rows[:500], gyroscope=rows[500:])
    assert_matches_sql(
        roster.user_roster(spark, data_dir), roster.ROSTER_SNAPSHOTS_SQL, data_dir
    )


def test_links_users_across_long_chains_and_large_sessions(spark, tmp_path):
    chain = random.Random(0).sample([f"c{n:03d}" for n in range(120)], 120)
    edges = [(user, f"s{n + step}") for n, user in enumerate(chain) for step in (0, 1)]
    edges += [(f"h{n:03d}", "hub") for n in range(200)] + [
        ("x", ""),
        ("y", ""),
        ("z", None),
    ]
    rows = [
        make_reading(seq, user, 0, session_id=session)
        for seq, (user, session) in enumerate(edges)
    ]
    expected = [(user, "c000", 120) for user in chain] + [
        (user, user, 1) for user in "xyz"
    ]
    expected += [(f"h{n:03d}", "h000", 200) for n in range(200)]
    data_dir = write_tables(tmp_path, light=rows)
    assert_same_rows(recordings.linked_user_ids(spark, data_dir), expected)


def test_session_with_hundreds_of_overlaps_matches_sql(spark, tmp_path):
    rng = random.Random(0)
    starts = [rng.randrange(500) * 1000 for _ in range(700)]
    intervals = [
        (-(10**12), 10**12),
        *((ts, ts + rng.choice([0, 1000, 2500])) for ts in starts),
    ]
    rows = [
        make_reading(2 * n + endpoint_idx, "shared", ts, session_id=f"s{n}")
        for n, interval in enumerate(intervals)
        for endpoint_idx, ts in enumerate(interval)
    ]
    data_dir = write_tables(tmp_path, light=rows)
    overlaps_df = recordings.overlapping_sessions(spark, data_dir)
    assert_matches_sql(overlaps_df, recordings.OVERLAPPING_SESSIONS_SQL, data_dir)


@pytest.mark.parametrize(("n_slots", "least"), [(1, 0), (64, 1_000), (1 << 20, 2_000)])
def test_duplicates_are_never_flagged_unique_despite_hash_collisions(
    spark, monkeypatch, n_slots, least
):
    monkeypatch.setattr(repeats, "_SLOTS", n_slots)
    df = spark.range(4_000).selectExpr("id", "nullif(id % 3000, 0) AS key")
    flagged_df = repeats.with_unique_flag(df, ["key"])
    assert_same_rows(flagged_df.drop(repeats.IS_UNIQUE), df)
    unique_ids = {row.id for row in flagged_df.filter(repeats.IS_UNIQUE).collect()}
    assert unique_ids <= set(range(1_000, 3_000)) and len(unique_ids) >= least


def test_gravity_separation_matches_sequential_model(spark, data_dir):
    assert_same_rows(
        signals.gravity_separation(spark, data_dir), models.estimate_gravity(data_dir)
    )


@pytest.mark.parametrize(
    "steps", [[4999], [1, 1, 1, 20, 900, 4999], [200] * 400 + [5000]]
)
def test_gravity_filter_propagates_extreme_outlier_across_slices(
    spark, tmp_path, steps
):
    rng = random.Random(0)
    timestamps = accumulate(rng.choices(steps, k=2500))
    rows = [
        make_reading(
            seq,
            "a",
            ts,
            vals=[3e38 if seq == 11 else rng.gauss(9, 1), rng.gauss(0, 5), 0.0],
        )
        for seq, ts in enumerate(timestamps)
    ]
    data_dir = write_tables(tmp_path, accelerometer=rows)
    assert_same_rows(
        signals.gravity_separation(spark, data_dir), models.estimate_gravity(data_dir)
    )


LAGS = st.integers(-3, 3) | st.integers(-(2**50), 2**50)
DAILY_LAGS = st.dictionaries(st.integers(-30, 30_000), LAGS, min_size=1, max_size=25)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(lags_per_user=st.lists(DAILY_LAGS, min_size=15, max_size=15))
def test_median_slope_matches_median_of_pairwise_slopes(spark, lags_per_user):
    points = [sorted(lags.items()) for lags in lags_per_user]
    slopes = [
        [(y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(p, 2)]
        for p in points
    ]
    data_type = "array<struct<x: long, y: long>>"
    actual = evaluate_column_function(
        spark, lambda series: median_slope(series.x, series.y), data_type, points
    )
    assert actual == [
        statistics.median_low(group) if group else None for group in slopes
    ]
