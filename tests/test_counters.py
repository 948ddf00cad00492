"""Tests for the exact integer and float32 session counters."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from sensorloom.operators.counters import with_counters
from sensorloom.operators.float32 import with_float32_counters
from sensorloom.plans import roster, state, stats
from sensorloom.session import settings_applied
from sensorloom.sources.inputs import read_readings
from tests import models
from tests.compare import assert_same_rows
from tests.tables import T0, load_readings, make_reading, write_tables

# Input (user, milliseconds after midnight, session), then expected (count, clock, seconds, rate).
WORKED_EXAMPLE = [
    ("a", 0, "s1", 1, "12:00:00:000", "000.00", "21474836.00"),
    ("a", 1000, "s1", 2, "12:00:01:000", "001.00", "002.00"),
    ("b", 1200, "s9", 1, "12:00:01:200", "000.00", "21474836.00"),
    ("a", 1500, "s2", 3, "12:00:01:500", "001.50", "002.00"),
    ("b", 1503, "s9", 2, "12:00:01:503", "000.30", "006.67"),
    ("b", 1507, "s9", 3, "12:00:01:507", "000.30", "010.00"),
    ("a", 6499, "s2", 4, "12:00:06:499", "006.50", "000.62"),
    ("a", 11499, "s2", 0, "12:00:11:499", "000.00", "000.00"),
    ("a", 11749, "s2", 1, "12:00:11:749", "000.25", "004.00"),
    ("b", 20000, "s9", 0, "12:00:20:000", "000.00", "000.00"),
]


def test_worked_example(spark, tmp_path):
    rows = [
        make_reading(n, *row[:2], session_id=row[2])
        for n, row in enumerate(WORKED_EXAMPLE)
    ]
    data_dir = write_tables(tmp_path, light=rows)
    expected = [
        ("light", n, row[0], *row[3:], row[2]) for n, row in enumerate(WORKED_EXAMPLE)
    ]
    assert_same_rows(stats.session_stats(spark, data_dir), expected)
    snapshots = [(1, 0, T0, ["a"]), (2, 0, T0 + 1200, ["a", "b"])]
    assert_same_rows(roster.user_roster(spark, data_dir), snapshots)


@pytest.mark.parametrize("gap_ms", [1, 37, 60_000])
def test_counters_match_sequential_model_across_gap_thresholds(spark, odd_dir, gap_ms):
    counters_df = with_counters(read_readings(spark, odd_dir), gap_ms=gap_ms)
    model_counters = models.counters(load_readings(odd_dir), gap_ms)
    expected = [
        (row.sensor, row.seq, count, elapsed) for row, count, elapsed in model_counters
    ]
    assert_same_rows(
        counters_df.select("sensor", "seq", "record_count", "elapsed_cs"), expected
    )


def test_saved_state_with_future_timestamp_reduces_elapsed_time(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        light=[
            make_reading(1, "a", 0),
            make_reading(2, "a", 100),
            make_reading(3, "b", 0),
        ],
        state_changelog=[
            (1, "a", (7, "000.50", "", T0 + 1006, "")),
            (2, "b", (7, "", "", T0, "")),
        ],
    )
    resumed_df = state.resume_session_stats(spark, data_dir, str(tmp_path / "out"))
    expected = [(1, "a", 8, -51, True), (2, "a", 9, -41, True), (3, "b", 1, 0, False)]
    assert_same_rows(resumed_df.drop("sensor"), expected)
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine" / "v1"))
    assert_same_rows(quarantine_df.select("user_id"), [("b",)])


def test_float32_counters_match_sequential_model(spark, data_dir):
    expected = models.compute_float32_stats(load_readings(data_dir))
    assert_same_rows(stats.session_stats_float32(spark, data_dir), expected)


def test_float32_counters_with_split_slices(spark, odd_dir, tiny_slices):
    expected = models.compute_float32_stats(load_readings(odd_dir))
    assert_same_rows(stats.session_stats_float32(spark, odd_dir), expected)


def test_float32_counters_across_arrow_batches_and_time_segments(spark, odd_dir):
    with settings_applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        counters_df = with_float32_counters(
            read_readings(spark, odd_dir), leg_ms=10_000
        )
        columns = (
            "sensor",
            "seq",
            "user_id",
            "record_count",
            "time_sum_sec",
            "count_per_second",
        )
        assert_same_rows(
            counters_df.select(*columns),
            models.compute_float32_stats(load_readings(odd_dir)),
        )


def test_drift_report_compares_exact_and_float32_counters(spark, data_dir):
    rows = load_readings(data_dir)
    diffs_by_user = defaultdict(list)
    for exact, approx in zip(
        models.counters(rows), models.compute_float32_stats(rows), strict=True
    ):
        (row, count, elapsed), (*_, seconds, rate) = exact, approx
        drift = abs(int(seconds.replace(".", "")) - elapsed)
        diffs_by_user[row.user_id].append(
            (drift, rate != models.format_rate(count, elapsed))
        )
    expected = [
        (
            user,
            len(d),
            sum(drift > 0 for drift, _ in d),
            sum(rate_differs for _, rate_differs in d),
            max(d)[0],
        )
        for user, d in diffs_by_user.items()
    ]
    assert_same_rows(stats.counter_drift_report(spark, data_dir), expected)


@pytest.mark.parametrize("arrival", ["id * 3", "0L"], ids=["steady", "at one instant"])
def test_hot_key_is_spread_across_partitions(spark, arrival):
    readings_df = spark.range(1_000_000).selectExpr(
        "'light' AS sensor",
        "id AS seq",
        "'a' AS user_id",
        "id AS time_ms",
        f"{arrival} arrival_ms",
    )
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        by_partition = with_counters(readings_df).groupBy(F.spark_partition_id())
        sizes = by_partition.agg(F.count_if(F.expr("record_count = seq + 1"))).collect()
    assert sum(size for _, size in sizes) == 1_000_000
    assert max(size for _, size in sizes) < 500_000


def test_float32_counters_over_two_day_burst(spark, tmp_path):
    rng = random.Random(0)
    gaps = [
        rng.choice([0, 3, 4985, 4995, 4999, rng.randrange(4000, 5000)])
        for _ in range(52_000)
    ]
    rows = [
        make_reading(seq, "always on", ts) for seq, ts in enumerate(accumulate(gaps))
    ]
    data_dir = write_tables(tmp_path, light=rows)
    counters_df = with_float32_counters(read_readings(spark, data_dir))
    columns = (
        "sensor",
        "seq",
        "user_id",
        "record_count",
        "time_sum_sec",
        "count_per_second",
    )
    assert_same_rows(
        counters_df.select(*columns),
        models.compute_float32_stats(load_readings(data_dir)),
    )
