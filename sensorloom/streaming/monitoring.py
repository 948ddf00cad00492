"""Streaming metrics on recording activity, based on broker arrival time.

`disorder_ms` is the allowed lateness: how far a row's arrival_ms may lag earlier micro-batches.
State is retained that much longer. An upstream `watermarks.LateRowFilter` quarantines later rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import MINUTE_MS, SECOND_MS
from sensorloom.operators.counters import BURST_GAP_MS
from sensorloom.operators.feeds import filter_keyed_records
from sensorloom.schemas import ARRIVAL_ORDER, FEED_RATES
from sensorloom.streaming.watermarks import (
    milliseconds,
    window_start_ms,
    with_event_time,
)

RATE_KEY = ("sensor", "window_ms")


def closed_bursts(
    readings: DataFrame, gap_ms: int = BURST_GAP_MS, disorder_ms: int = 0
) -> DataFrame:
    """Emit each burst once the watermark is `gap_ms` past its end. Use with append mode.

    Session windows also merge rows exactly one gap apart, so the gap is shortened by 1 ms.
    """
    records = with_event_time(
        filter_keyed_records(readings), "arrived", "arrival_ms", disorder_ms
    )
    return (
        records.groupBy(
            "user_id", F.session_window("arrived", milliseconds(gap_ms - 1))
        )
        .agg(
            F.min("arrival_ms").alias("start_ms"),
            F.max("arrival_ms").alias("end_ms"),
            F.count("*").alias("n_records"),
            F.max_by("session_id", F.struct(*ARRIVAL_ORDER)).alias("session_id"),
        )
        .drop("session_window")
    )


def count_feed_records(
    readings: DataFrame,
    length_ms: int = MINUTE_MS,
    slide_ms: int = 10 * SECOND_MS,
    disorder_ms: int = 0,
) -> DataFrame:
    """Return running record counts per sensor, sliding window and user. Use with update mode.

    The row with a null user_id holds the window total. is_new marks a user's first micro-batch in
    a window, when all their rows share one batch timestamp, which is stable across restarts.
    """
    if length_ms % slide_ms:
        raise ValueError("the length of a window must be a multiple of its step")
    window = F.window("arrived", milliseconds(length_ms), milliseconds(slide_ms))
    rollup_user_id = F.explode(F.array_distinct(F.array(F.lit(None), "user_id")))
    return (
        with_event_time(readings, "arrived", "arrival_ms", disorder_ms, slide_ms)
        .withColumns({"user_id": rollup_user_id, "_batch_time": F.current_timestamp()})
        .groupBy("sensor", window, "user_id")
        .agg(
            F.count("*").alias("n_records"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"),
        )
        .withColumn("window_ms", window_start_ms(slide_ms))
        .withColumn("per_second", F.col("n_records") / (length_ms / SECOND_MS))
        .drop("window")
    )


def feed_rates(record_counts: DataFrame, previous_rates: DataFrame) -> DataFrame:
    """Compute updated `FEED_RATES` rows from a `count_feed_records` batch and `previous_rates`.

    Streaming queries do not support exact distinct counts, so each batch adds its new users.
    """
    updates_df = record_counts.groupBy(*RATE_KEY).agg(
        F.max("n_records").alias("n_records"),
        F.max("per_second").alias("per_second"),
        F.count(F.when(F.col("is_new"), F.col("user_id"))).alias("n_new"),
    )
    merged_df = updates_df.join(
        previous_rates.select(*RATE_KEY, "n_users"), list(RATE_KEY), "left"
    )
    n_users = F.zeroifnull("n_users") + F.col("n_new")
    return merged_df.withColumn("n_users", n_users).select(FEED_RATES.names)
