"""Running record count and elapsed recording time per user.

A user's first record has a count of 1. A record that follows an inactivity gap of `gap_ms` or more
starts a new burst and resets both counters to 0. Every other record increments the count and adds
its gap, in centiseconds, to the elapsed time.

Records are bucketed into slices of `gap_ms`, so an inactivity gap can only occur between slices.
Slices are pre-aggregated before any shuffle, and only the summaries are windowed per user: at most
17,280 per day at the default five seconds, regardless of how many rows the user sends.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.functions.formats import format_hundredths, format_rate
from sensorloom.functions.times import format_clock_time, floor_div, time_between
from sensorloom.operators.feeds import filter_keyed_records
from sensorloom.operators.ordered import (
    SUBSLICE,
    SLICE,
    cut,
    split_skewed_slices,
    cumulative_frame,
)
from sensorloom.schemas import ARRIVAL_ORDER, STATS, USER_STATE
from sensorloom.session import checkpoint_frame

BURST_GAP_MS = 5_000
# Composite key of a slice.
USER_SLICE = (SLICE, SUBSLICE, "user_id")


@dataclass(frozen=True)
class CountingRule:
    """Configuration and transformations for computing the running counters.

    `order` must uniquely order the records and start with the timestamp used to measure gaps. A
    record older than its user's initial state decreases the elapsed time. `forward_only` instead
    clamps its timestamp to that of the state, provided the state came from a counted record: a
    state restored from a log has no time_ms.
    """

    gap_ms: int = BURST_GAP_MS
    order: Sequence[str] = ARRIVAL_ORDER
    forward_only: bool = False

    def sliced(self, readings: DataFrame) -> DataFrame:
        """Filter to keyed records and assign each to a slice."""
        return cut(filter_keyed_records(readings), self.order[0], self.gap_ms)

    def chain(
        self,
        df: DataFrame,
        start: DataFrame | None = None,
        extra_aggs: Sequence[Column] = (),
    ) -> DataFrame:
        """Aggregate `sliced` output to one row per slice, with `extra_aggs` and the columns below.

        first_ms, last_ms, n_records: the time range and record count of the slice.
        before_ms: the timestamp of the user's previous record, if any.
        is_last: whether this is the user's last slice.
        burst_no, burst_ms: the 1-based number and start time of the burst containing the slice.
        slice_cs: the elapsed time contributed by the slice's records.
        record_count, elapsed_cs: the counters after the slice's last record.
        resumed: whether `start` has a record_count, elapsed_cs and prev_ms to resume from.
        held_ms: the lower bound that the user's timestamps are clamped to, if any.
        """
        user_window = Window.partitionBy("user_id").orderBy(SLICE, SUBSLICE)
        burst_window = cumulative_frame(
            Window.partitionBy("user_id", "burst_no").orderBy(SLICE, SUBSLICE)
        )
        gap = time_between("before_ms", "first_ms")
        is_first_burst = F.col("burst_no") == 1
        # The first record after an inactivity gap is not counted.
        base_count = F.when(
            is_first_burst, F.zeroifnull("_start.record_count")
        ).otherwise(-1)
        base_elapsed = F.when(
            is_first_burst, F.zeroifnull("_start.elapsed_cs")
        ).otherwise(0)
        boundary_cols = {
            "before_ms": F.coalesce(
                F.lag("last_ms").over(user_window), "_start.prev_ms"
            ),
            "is_last": F.lead("last_ms").over(user_window).isNull(),
        }
        gap_cols = {
            "burst_no": F.count_if(gap >= self.gap_ms).over(
                cumulative_frame(user_window)
            )
            + 1,
            "slice_cs": F.col("slice_cs") + self._added_cs(gap),
        }
        counter_cols = {
            "record_count": base_count + F.sum("n_records").over(burst_window),
            "elapsed_cs": base_elapsed + F.sum("slice_cs").over(burst_window),
            "burst_ms": F.min("first_ms").over(burst_window),
            "resumed": F.col("_start").isNotNull(),
            "held_ms": F.col("_start.held_ms"),
        }
        slices = self._summarise(df, start, extra_aggs)
        return (
            slices.withColumns(boundary_cols)
            .withColumns(gap_cols)
            .withColumns(counter_cols)
            .drop("_start")
        )

    def bounded(
        self, df: DataFrame, slices: DataFrame, start: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split any skewed slices and return the rows and their slice summaries.

        `slices` is the output of `chain` and should be checkpointed or cached.
        """
        split_df = split_skewed_slices(df, slices, ["user_id"], self.order)
        return (
            (df, slices)
            if split_df is None
            else (split_df, self.chain(split_df, start))
        )

    def per_record(self, df: DataFrame, slices: DataFrame) -> DataFrame:
        """Add gap_ms, burst_no, record_count, elapsed_cs and resumed to the rows from `bounded`."""
        seed_rows = slices.select(
            *USER_SLICE,
            "burst_no",
            "resumed",
            "held_ms",
            F.col("before_ms").alias("_at"),
            (F.col("record_count") - F.col("n_records")).alias("record_count"),
            (F.col("elapsed_cs") - F.col("slice_cs")).alias("elapsed_cs"),
        )
        # A seed row has a null timestamp, so it sorts first and sets its slice's initial values.
        timestamp = F.col(self.order[0])
        window = Window.partitionBy("user_id", SLICE, SUBSLICE).orderBy(*self.order)
        running_window = cumulative_frame(window)
        prev_timestamp = F.lag("_at").over(window)
        gap = time_between("_before", timestamp)
        if self.forward_only:
            gap = time_between(
                F.greatest("_before", "held_ms"), F.greatest(timestamp, "held_ms")
            )
        increment_cs = F.coalesce("elapsed_cs", self._added_cs(F.col("gap_ms")))
        counter_cols = {
            "record_count": F.sum("record_count").over(running_window),
            "elapsed_cs": F.sum(increment_cs).over(running_window),
            "burst_no": F.first("burst_no").over(running_window),
            "resumed": F.first("resumed").over(running_window),
        }
        return (
            df.withColumns({"_at": timestamp, "record_count": F.lit(1).cast("long")})
            .unionByName(seed_rows, allowMissingColumns=True)
            .withColumns(
                {
                    "_before": prev_timestamp,
                    "held_ms": F.first("held_ms").over(running_window),
                }
            )
            .withColumn("gap_ms", gap)
            .withColumns(counter_cols)
            .filter(timestamp.isNotNull())
            .drop("_at", "_before", "held_ms")
        )

    def last_record(self) -> Column:
        """Return the last-record aggregate to pass to `chain` before calling `per_user`."""
        return F.max(F.struct(F.struct(*self.order), "time_ms", "session_id")).alias(
            "last"
        )

    def per_user(self, slices: DataFrame) -> DataFrame:
        """Return each user's final `USER_STATE` from the output of `chain`."""
        last_slices = slices.filter("is_last").withColumnRenamed("last_ms", "prev_ms")
        return last_slices.select("*", "last.time_ms", "last.session_id").select(
            USER_STATE.names
        )

    def _summarise(
        self, df: DataFrame, start: DataFrame | None, extra_aggs: Sequence[Column]
    ) -> DataFrame:
        """Compute the record count, time range and elapsed time of each slice.

        Duplicate timestamps add no time, so only distinct ones are collected (at most `gap_ms`).
        """
        timestamps = F.col("_instants")
        slices = df.groupBy(*USER_SLICE).agg(
            F.count("*").alias("n_records"),
            F.sort_array(F.collect_set(self.order[0])).alias("_instants"),
            *extra_aggs,
        )
        slices = _with_initial_state(slices, start, self.forward_only)
        if self.forward_only:
            clamped = F.transform(
                timestamps, lambda ts: F.greatest(ts, "_start.held_ms")
            )
            slices = slices.withColumn("_instants", clamped)

        gaps = F.zip_with(
            timestamps,
            F.slice(timestamps, 2, self.gap_ms),
            lambda ts, next_ts: next_ts - ts,
        )
        zero = F.lit(0).cast("long")
        summary_cols = {
            "first_ms": F.array_min(timestamps),
            "last_ms": F.array_max(timestamps),
            "slice_cs": F.aggregate(
                gaps, zero, lambda acc, gap: acc + self._added_cs(gap)
            ),
        }
        return slices.withColumns(summary_cols).drop("_instants")

    def _added_cs(self, gap: Column) -> Column:
        """The hundredths of a second that a gap adds: none if it is a silence or does not exist."""
        return F.when(gap < self.gap_ms, floor_div(gap, 10, offset=5)).otherwise(0)


def with_counters(
    readings: DataFrame,
    start: DataFrame | None = None,
    gap_ms: int = BURST_GAP_MS,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Add gap_ms, burst_no, record_count, elapsed_cs and resumed to every keyed record.

    `start` holds each user's initial state: record_count, elapsed_cs and prev_ms.
    """
    rule = CountingRule(gap_ms, order)
    df = rule.sliced(readings)
    df, slices = rule.bounded(df, checkpoint_frame(rule.chain(df, start)), start)
    return rule.per_record(df, slices).drop(SLICE, SUBSLICE)


def final_counters(
    readings: DataFrame, start: DataFrame | None = None, gap_ms: int = BURST_GAP_MS
) -> DataFrame:
    """Return the final `USER_STATE` of each user with a record, without shuffling raw readings."""
    rule = CountingRule(gap_ms)
    slices = rule.chain(rule.sliced(readings), start, [rule.last_record()])
    return rule.per_user(slices)


def arrival_slices(readings: DataFrame, gap_ms: int = BURST_GAP_MS) -> DataFrame:
    """Return `CountingRule.chain` slice summaries, for callers that need no per-row counters."""
    rule = CountingRule(gap_ms)
    return rule.chain(rule.sliced(readings))


def with_published_fields(counters: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Add the public stats record's string fields: clock, time_sum_sec and count_per_second."""
    return counters.withColumns(
        {
            "clock": format_clock_time(F.col("time_ms"), timezone),
            "time_sum_sec": format_hundredths(F.col("elapsed_cs")),
            "count_per_second": format_rate(F.col("record_count"), F.col("elapsed_cs")),
        }
    )


def stats_records(
    readings: DataFrame, gap_ms: int = BURST_GAP_MS, timezone: str = "UTC"
) -> DataFrame:
    """Build one public record in the `STATS` schema for every keyed record.

    Output partitions are sorted by user, so queries that filter on a user can skip most of a file.
    """
    counters = with_counters(readings.drop("vals"), gap_ms=gap_ms)
    return with_published_fields(counters, timezone).select(STATS.names)


def records_per_second() -> Column:
    """Return the numeric record rate for analysis, or null if no time has elapsed."""
    return F.try_divide(F.col("record_count") * 100.0, F.col("elapsed_cs"))


def _with_initial_state(
    slices: DataFrame, start: DataFrame | None, forward_only: bool
) -> DataFrame:
    if start is None:
        state_schema = (
            "struct<record_count: long, elapsed_cs: long, prev_ms: long, held_ms: long>"
        )
        return slices.withColumn("_start", F.lit(None).cast(state_schema))
    lower_bound = F.when(
        F.col("time_ms").isNotNull() if forward_only else F.lit(False), F.col("prev_ms")
    )
    state = F.struct(
        "record_count", "elapsed_cs", "prev_ms", lower_bound.alias("held_ms")
    )
    return slices.join(
        start.select("user_id", state.alias("_start")), "user_id", "left"
    )
