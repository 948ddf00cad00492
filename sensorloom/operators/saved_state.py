"""Read and audit the changelog in which a running service persists its per-user counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.formats import format_rate, parse_hundredths
from sensorloom.functions.times import floor_div
from sensorloom.operators.counters import BURST_GAP_MS, final_counters
from sensorloom.operators.ordered import (
    WIDE_RANGE_SLICE_WIDTHS,
    with_preceding_aggregates,
)
from sensorloom.schemas import USER_STATE


def unpack_changelog(changelog: DataFrame) -> DataFrame:
    """Flatten the saved state and add elapsed_cs and `usable` (whether a restart could restore it)."""
    is_usable = F.expr(
        "record_count >= 0 AND prev_ms >= 0"
        " AND elapsed_cs IS NOT NULL AND clock IS NOT NULL AND session_id IS NOT NULL"
    )
    return (
        changelog.select("entry_id", "user_id", "saved", "saved.*")
        .withColumn("elapsed_cs", parse_hundredths(F.col("time_sum_sec")))
        .withColumn("usable", F.coalesce(is_usable, F.lit(False)))
    )


def get_latest_states(changelog: DataFrame) -> DataFrame:
    """Return each user's latest entry, unpacked, unless it is a tombstone."""
    return unpack_changelog(
        _get_latest_entries(changelog).filter(F.col("saved").isNotNull())
    )


def get_deleted_users(changelog: DataFrame) -> DataFrame:
    """Return the ids of users whose latest entry is a tombstone."""
    return (
        _get_latest_entries(changelog).filter(F.col("saved").isNull()).select("user_id")
    )


def to_initial_states(states: DataFrame) -> DataFrame:
    """Convert usable latest states to `USER_STATE`. time_ms is null: only a clock string is saved."""
    usable_states = states.filter("usable").withColumn(
        "time_ms", F.lit(None).cast("long")
    )
    return usable_states.select(USER_STATE.names)


def merge_readings(states: DataFrame, readings: DataFrame) -> DataFrame:
    """Upsert counters from later `readings` into `USER_STATE` rows that also have an `origin`.

    origin is 'kept' for a restored user without readings, 'updated' for one with readings, and
    'inserted' for a user who appears only in the readings.
    """
    updated_states = final_counters(readings, start=states)
    value_cols = USER_STATE.names[1:]
    existing = states.select("user_id", "origin", F.struct(value_cols).alias("old"))
    updates = updated_states.select("user_id", F.struct(value_cols).alias("new"))
    origin = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNotNull() & (F.col("origin") == "kept"), "updated")
        .otherwise(F.col("origin"))
    )
    return (
        existing.join(updates, "user_id", "full")
        .select(
            "user_id", F.coalesce("new", "old").alias("state"), origin.alias("origin")
        )
        .select("user_id", "state.*", "origin")
    )


def to_published_stats(entries: DataFrame) -> DataFrame:
    """Filter an unpacked changelog to usable entries and tombstones, and add the published rate."""
    rate = format_rate(F.col("record_count"), F.col("elapsed_cs"))
    return entries.filter("usable OR saved IS NULL").withColumn(
        "count_per_second", rate
    )


def audit_state_transitions(
    changelog: DataFrame, gap_ms: int = BURST_GAP_MS
) -> DataFrame:
    """Classify each entry by its state transition from the same user's previous entry.

    Elapsed time has a tolerance of 0.01 s, because the writer rounds in single precision.
    """
    entry = F.struct("entry_id", "usable", "elapsed_cs", "saved")
    entries = with_preceding_aggregates(
        unpack_changelog(changelog),
        ["user_id"],
        ["entry_id"],
        {"before": (F.max, entry)},
        WIDE_RANGE_SLICE_WIDTHS,
    )
    count = F.col("record_count")
    elapsed = F.col("elapsed_cs")
    prev_entry = F.col("before")
    gap = F.col("prev_ms") - prev_entry.saved.prev_ms
    is_reset = (count == 0) & (elapsed == 0)
    is_step = (count - prev_entry.saved.record_count == 1) & (
        F.abs(elapsed - prev_entry.elapsed_cs - floor_div(gap, 10, offset=5)) <= 1
    )
    verdict = (
        F.when(F.col("saved").isNull(), "deleted")
        .when(~F.col("usable"), "unusable")
        .when(prev_entry.isNull() | ~prev_entry.usable, "start")
        .when(F.col("saved") == prev_entry.saved, "replay")
        .when((gap >= gap_ms) & is_reset, "reset")
        .when((gap < gap_ms) & is_step, "step")
        .otherwise("broken")
    )
    return entries.select("entry_id", "user_id", verdict.alias("verdict"))


def _get_latest_entries(changelog: DataFrame) -> DataFrame:
    latest_entry = F.max(F.struct("entry_id", "saved")).alias("entry")
    return changelog.groupBy("user_id").agg(latest_entry).select("user_id", "entry.*")
