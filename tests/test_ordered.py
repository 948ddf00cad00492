"""Tests that sliced operators match a per-key window without processing each key in one task."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorloom.operators import ordered
from sensorloom.operators.groups import with_group_aggregates
from sensorloom.operators.ordered import SUBSLICE, SLICE
from sensorloom.operators.percentiles import compute_exact_percentiles
from sensorloom.operators.runs import collapse_runs
from sensorloom.session import settings_applied
from tests.compare import assert_same_rows, collect_rows
from tests.tables import frame


@pytest.fixture
def events(spark):
    rng = random.Random(0)
    amounts = [None, 1, 5]
    rows = [
        (
            rng.choice("aaab"),
            rng.choice([17, rng.randint(-300, 300)]),
            seq,
            rng.choice(amounts),
        )
        for seq in rng.sample(range(-2000, 2000), 600)
    ]
    return frame(spark, rows, "key string, at long, seq long, amount long")


@pytest.mark.parametrize("widths", [(), (1,), (10,), (7, 3), (2, 2, 2)])
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_preceding_aggregates_match_plain_window(events, tiny_slices, keys, widths):
    aggs = {
        "total": (F.sum, F.col("amount")),
        "previous": (F.max, F.struct("at", "seq")),
    }
    sliced_df = ordered.with_preceding_aggregates(
        events, keys, ["at", "seq"], aggs, widths, ties=True
    )
    window = Window.partitionBy(*keys).orderBy("at", "seq")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = events.select(
        "seq", F.sum("amount").over(preceding), F.lag("seq").over(window)
    )
    assert_same_rows(sliced_df.select("seq", "total", "previous.seq"), expected_df)


@pytest.mark.parametrize("may_broadcast", [100, 0])
@pytest.mark.parametrize("seq", ["id", "xxhash64(id)"])
def test_splits_slice_skewed_by_tied_timestamps(spark, monkeypatch, may_broadcast, seq):
    monkeypatch.setattr(ordered, "MAX_BROADCAST_SLICES", may_broadcast)
    df = spark.range(30_000).selectExpr(
        "'hot' AS key", "if(id % 3 = 0, 50, id) AS at", f"{seq} AS seq"
    )
    sliced_df = ordered.cut(df, "at", 100)
    sizes_df = sliced_df.groupBy("key", SLICE).agg(F.count("*").alias("n_records"))
    with settings_applied(spark, {ordered.MAX_SLICE_ROWS_SETTING: "500"}):
        split_df = ordered.split_skewed_slices(
            sliced_df, sizes_df, ["key"], ["at", "seq"]
        )
    slice_ids = collect_rows(split_df.orderBy("at", "seq").select(SLICE, SUBSLICE))
    assert len(slice_ids) == 30_000
    assert slice_ids == sorted(slice_ids)
    assert max(len(list(group)) for _, group in groupby(slice_ids)) <= 500


def test_max_slice_rows_scales_with_input_within_bounds(spark):
    limits = [ordered.get_max_slice_rows(spark, n_rows) for n_rows in (0, 10**12)]
    assert limits == [100_000, 10_000_000]


def test_overlapping_slices_match_plain_range_window(events):
    range_window = Window.orderBy("at").rangeBetween(-25, 4)
    padded_df = ordered.with_overlapping_slices(
        events, "at", before=25, after=4, width=10
    )
    sliced_df = padded_df.withColumn(
        "n", F.count("*").over(range_window.partitionBy("key", SLICE))
    )
    expected_df = events.select(
        "seq", F.count("*").over(range_window.partitionBy("key"))
    )
    assert_same_rows(
        sliced_df.filter(ordered.is_original("at", 10)).select("seq", "n"), expected_df
    )


@pytest.mark.parametrize(
    ("max_step", "min_rows"), [(None, 1), (None, 6), (2, 1), (3, 4)]
)
def test_runs_continue_across_slices(spark, max_step, min_rows):
    rng, value, rows = random.Random(1), 0, []
    for ts in sorted(rng.sample(range(-500, 500), 600)):
        value = rng.randrange(3) if rng.random() < (0.5 if ts < 0 else 0.04) else value
        rows.append(("k", ts, value, ts % 7))
    expected = []
    for key, ts, value, amount in rows:
        run = expected[-1] if expected else None
        if run and run[1] == value and ts - run[3] <= (max_step or 1000):
            run[3:] = ts, run[4] + 1, run[5] + amount
        else:
            expected.append([key, value, ts, ts, 1, amount])
    df = frame(spark, rows, "key string, at long, value long, amount long")
    runs_df = collapse_runs(
        df, ["key"], "at", ["value"], ["amount"], max_step, min_rows, width=16
    )
    assert_same_rows(runs_df, [run for run in expected if run[4] >= min_rows])


@pytest.mark.parametrize("widths", [(), (16, 4)])
def test_percentiles_match_nearest_rank_method(events, widths):
    percents = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = []
    for key, group in groupby(
        sorted(collect_rows(events.select("key", "at"))), lambda row: row[0]
    ):
        values = [ts for _, ts in group]
        ranks = (-(-percent * len(values) // 100) for percent in percents.values())
        expected.append((key, len(values), *(values[rank - 1] for rank in ranks)))
    assert_same_rows(
        compute_exact_percentiles(events, ["key"], "at", percents, widths), expected
    )


def test_group_aggregates_match_plain_window(events):
    aggs = {"total": (F.sum, F.col("amount")), "least": (F.min, F.col("at"))}
    salted_df = with_group_aggregates(events, ["key"], aggs, salt_by="seq")
    window = Window.partitionBy("key")
    expected_df = events.select(
        "seq", F.sum("amount").over(window), F.min("at").over(window)
    )
    assert_same_rows(salted_df.select("seq", "total", "least"), expected_df)
