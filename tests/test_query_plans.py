"""Tests for query plan properties that matter at scale but are not visible in small results."""

import re

import pytest

from sensorloom.operators import (
    counters,
    display,
    feeds,
    messages,
    roster,
    signals,
    timing,
    usage,
)
from sensorloom.operators.samples import motion_samples
from sensorloom.session import settings_applied
from sensorloom.sources.inputs import read_readings, read_registry


@pytest.fixture
def readings(spark, sample_dir):
    return read_readings(spark, sample_dir)


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that gets a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df):
        with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_rounding_validation_and_encoding_do_not_shuffle(
    spark, sample_dir, readings, plan_of
):
    encoded_df = messages.encode_readings(readings, read_registry(spark, sample_dir))
    for df in (
        display.round_readings(readings),
        feeds.with_failure_reasons(readings),
        encoded_df,
    ):
        assert "Exchange" not in plan_of(df)


def test_counters_shuffle_once_and_prune_vals_column(readings, plan_of):
    plan = plan_of(counters.stats_records(readings))
    assert not re.search("Python|Arrow|Pandas|Join|SinglePartition|vals#", plan)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(time_ms)" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "operator",
    [
        counters.final_counters,
        feeds.first_arrivals,
        feeds.latest_per_user,
        motion_samples,
        roster.first_seen,
        signals.align,
        timing.clock_offsets,
        timing.sample_times,
        usage.volume_rollup,
    ],
)
def test_partial_aggregation_precedes_first_shuffle(readings, plan_of, operator):
    plan = plan_of(operator(readings))
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert "Join" not in plan
