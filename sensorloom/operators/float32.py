"""Reproduce the session counters of a service that stores elapsed time as a float32 string.

Each update parses, adds, rounds and formats, so it depends on the exact previous total and cannot
be computed from partial sums. This recurrence is therefore evaluated sequentially. The scan reads
only a burst's arrival times, at most two per millisecond, and bursts longer than `leg_ms` are
processed in segments with a checkpoint in between. The full rows stay partitioned by slice.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.formats import (
    INT32_MAX,
    format_rate,
    format_seconds,
    parse_hundredths,
)
from sensorloom.functions.times import HOUR_MS, floor_div
from sensorloom.operators.counters import USER_SLICE, CountingRule
from sensorloom.operators.ordered import SUBSLICE, SLICE
from sensorloom.session import checkpoint_frame
from sensorloom.sources.tables import get_job_dataset, save

# Number of updates per burst to predict and verify in each iteration.
_LOOKAHEAD = 128


def with_float32_counters(readings: DataFrame, leg_ms: int = 6 * HOUR_MS) -> DataFrame:
    """Add the exact counters, plus time_sum_sec and count_per_second computed in float32."""
    rule = CountingRule()
    df = rule.sliced(readings)
    df, slice_counters = rule.bounded(df, checkpoint_frame(rule.chain(df)))
    arrivals = F.col("arrivals")
    # Keep at most two arrivals per timestamp: a zero gap can change a total of over 18 hours once,
    # but never changes a total twice.
    pruned_arrivals = F.filter(
        arrivals, lambda ts, index: ~ts.eqNullSafe(F.get(arrivals, index - 2))
    )
    slice_arrivals = (
        df.groupBy(*USER_SLICE)
        .agg(F.sort_array(F.collect_list("arrival_ms")).alias("arrivals"))
        .withColumn("arrivals", pruned_arrivals)
    )
    slices = checkpoint_frame(slice_counters.join(slice_arrivals, list(USER_SLICE)))

    # `array_position` is 1-based and `get` is 0-based, so this points just past the first match.
    next_index = F.array_position(arrivals, F.col("arrival_ms")).cast("int")
    is_tied = (F.col("gap_ms") == 0) & (
        F.get(arrivals, next_index) == F.col("arrival_ms")
    )
    total_cs = F.get("totals", F.when(is_tied, next_index).otherwise(next_index - 1))
    seconds = F.col("_seconds")
    count = F.col("record_count")
    rate = (
        F.when(seconds > 0, count.cast("float") / seconds)
        .when(count > 0, float("inf"))
        .otherwise(float("nan"))
    )
    return (
        rule.per_record(df, slices)
        .join(_accumulate_by_segment(slices, leg_ms), list(USER_SLICE))
        .withColumn("_seconds", (total_cs / 100).cast("float"))
        .select(
            *readings.columns,
            "record_count",
            "elapsed_cs",
            format_seconds(seconds).alias("time_sum_sec"),
            format_seconds(rate).alias("count_per_second"),
        )
    )


def summarize_rounding_drift(counters: DataFrame) -> DataFrame:
    """Report mismatch counts and maximum drift per user for `with_float32_counters` output."""
    exact_cs = F.col("elapsed_cs")
    drift_cs = F.abs(parse_hundredths(F.col("time_sum_sec")) - exact_cs)
    exact_rate = format_rate(F.col("record_count"), exact_cs)
    return counters.groupBy("user_id").agg(
        F.count("*").alias("n_records"),
        F.count_if(drift_cs > 0).alias("n_other_seconds"),
        F.count_if(F.col("count_per_second") != exact_rate).alias("n_other_rates"),
        F.max(drift_cs).alias("max_drift_cs"),
    )


def _accumulate_by_segment(slices: DataFrame, leg_ms: int) -> DataFrame:
    """Return each slice's `arrivals` and the rounded running `totals` for them, in centiseconds."""
    segment_no = floor_div(F.col("first_ms") - F.col("burst_ms"), leg_ms)
    is_burst_start = F.coalesce(F.col("before_ms") < F.col("burst_ms"), F.lit(True))
    segmented_df = slices.select(
        *USER_SLICE,
        "burst_ms",
        "arrivals",
        segment_no.alias("leg_no"),
        F.when(is_burst_start, F.array("first_ms", F.lit(0))).alias("origin"),
    )
    max_segment_no = segmented_df.agg(F.max("leg_no")).first()[0] or 0
    if max_segment_no:
        # Partition by segment on disk so that each segment's read can prune the others.
        segmented_df = save(
            segmented_df, get_job_dataset(segmented_df.sparkSession), ["leg_no"]
        )
    segments = [_with_running_totals(segmented_df.filter(F.col("leg_no") == 0))]
    for index in range(1, max_segment_no + 1):
        segments[-1] = checkpoint_frame(segments[-1])
        end_state = F.array(F.element_at("arrivals", -1), F.element_at("totals", -1))
        # Seed rows have a null slice, so each sorts first within its burst.
        seed_rows = (
            segments[-1]
            .groupBy("user_id", "burst_ms")
            .agg(F.max_by(end_state, F.struct(SLICE, SUBSLICE)).alias("origin"))
        )
        next_segment = segmented_df.filter(F.col("leg_no") == index)
        segments.append(
            _with_running_totals(
                next_segment.unionByName(seed_rows, allowMissingColumns=True)
            )
        )
    return reduce(DataFrame.unionByName, segments).select(
        *USER_SLICE, "arrivals", "totals"
    )


def _with_running_totals(slices: DataFrame) -> DataFrame:
    """Add `totals`. Each burst's first row must have an `origin`: its initial [timestamp, total]."""
    schema = slices.withColumn("totals", F.lit(None).cast("array<long>")).schema
    return (
        slices.repartition("user_id", "burst_ms")
        .sortWithinPartitions("burst_ms", "user_id", SLICE, SUBSLICE)
        .mapInArrow(_accumulate_batches, schema)
        .filter(F.col(SLICE).isNotNull())
    )


def _accumulate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state = np.zeros(2, np.int64)
    for batch in batches:
        arrivals = batch["arrivals"].flatten().to_numpy()
        offsets = np.append(
            0, np.cumsum(batch["arrivals"].value_lengths().fill_null(0))
        )
        # The first scan resumes from the previous batch. Each non-null `origin` starts a new scan.
        seeds = np.append(state, batch["origin"].flatten()).reshape(-1, 2)
        starts = np.append(0, offsets[np.flatnonzero(batch["origin"].is_valid())])
        ends = np.append(starts[1:], len(arrivals))

        prev_arrivals = np.roll(arrivals, 1)
        prev_arrivals[starts[starts < ends]] = seeds[starts < ends, 0]
        totals = _compute_running_totals(
            arrivals - prev_arrivals, starts, ends, seeds[:, 1]
        )
        state = (
            np.append(arrivals[-1], totals[-1]) if starts[-1] < ends[-1] else seeds[-1]
        )
        totals_per_slice = pa.ListArray.from_arrays(offsets.astype(np.int32), totals)
        yield batch.append_column("totals", totals_per_slice)


def _compute_running_totals(
    gaps: np.ndarray, starts: np.ndarray, ends: np.ndarray, base_totals: np.ndarray
) -> np.ndarray:
    """Compute running totals over all [start, end) ranges of `gaps` at once, from `base_totals`.

    Most increments match exact arithmetic, so a cumulative sum predicts the next totals and one
    vectorized float32 step verifies them. Predictions are accepted up to the first mismatch, which
    is replaced with the float32 result.
    """
    increments = (gaps + 5) // 10
    totals = np.zeros_like(gaps)
    while (is_active := starts < ends).any():
        starts = starts[is_active]
        ends = ends[is_active]
        base_totals = base_totals[is_active]
        indices = starts[:, None] + np.arange(min(_LOOKAHEAD, (ends - starts).max()))
        in_bounds = indices < ends[:, None]
        clipped_indices = np.minimum(indices, ends[:, None] - 1)
        predicted = base_totals[:, None] + np.cumsum(
            increments[clipped_indices], axis=1
        )
        actual = _add_gap_float32(
            predicted - increments[clipped_indices], gaps[clipped_indices]
        )
        totals[indices[in_bounds]] = actual[in_bounds]
        increments[indices[in_bounds]] += (actual - predicted)[in_bounds]
        n_matched = np.cumprod(actual == predicted, axis=1).sum(axis=1)
        starts = starts + np.minimum(n_matched + 1, in_bounds.sum(axis=1))
        base_totals = totals[starts - 1]
    return totals


def _add_gap_float32(total_cs: np.ndarray, gap_ms: np.ndarray) -> np.ndarray:
    seconds = (total_cs / 100).astype(np.float32) + (gap_ms / 1000).astype(np.float32)
    rounded_cs = np.minimum(
        np.floor((seconds * np.float32(100)).astype(float) + 0.5), INT32_MAX
    )
    rounded_seconds = rounded_cs.astype(np.float32) / np.float32(100)
    return np.rint(rounded_seconds.astype(float) * 100).astype(np.int64)
