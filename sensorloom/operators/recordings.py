"""Recording-level operators: catalogue, session overlap detection and user id linking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import MINUTE_MS, time_between, utc_day
from sensorloom.operators.components import find_component_roots
from sensorloom.operators.feeds import filter_keyed_records
from sensorloom.operators.groups import with_group_aggregates
from sensorloom.operators.ordered import with_preceding_aggregates
from sensorloom.schemas import SERIES_KEYS
from sensorloom.session import checkpoint_frame

_MAX_OVERLAPS_PER_ROW = 256


def build_catalogue(readings: DataFrame) -> DataFrame:
    """Return each recording's record count, time span, sensors and number of arrival days."""
    return (
        filter_keyed_records(readings)
        .groupBy(*SERIES_KEYS, "sensor", utc_day("arrival_ms").alias("day"))
        .agg(
            F.count("*").alias("n_records"),
            F.min("time_ms").alias("start_ms"),
            F.max("time_ms").alias("end_ms"),
            F.max("arrival_ms").alias("last_arrival_ms"),
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            *_span_aggregates(),
            F.sort_array(F.collect_set("sensor")).alias("sensors"),
            F.array_size(F.collect_set("day")).cast("long").alias("n_days"),
        )
    )


def merge_into_catalogue(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Merge readings into a stored catalogue, which must not already cover their arrival days."""
    sensors = F.array_distinct(F.flatten(F.collect_list("sensors")))
    return (
        stored.unionByName(build_catalogue(readings))
        .groupBy(*SERIES_KEYS)
        .agg(
            *_span_aggregates(),
            F.sort_array(sensors).alias("sensors"),
            F.sum("n_days").alias("n_days"),
        )
    )


def find_overlapping_sessions(readings: DataFrame) -> DataFrame:
    """Return each user's pairs of named sessions that overlap or touch in device time.

    A sweep line ranks each user's sessions by start time and counts the starts up to each end.
    The later sessions overlapping a given session then form a known rank range, which can be
    fetched with an equi-join. Non-overlapping pairs are never generated.
    """
    sessions = checkpoint_frame(_rank_sessions(readings))
    # Split large rank ranges into chunks and spread them across tasks to avoid skew.
    chunk_start = F.col("first")
    last_overlap_rank = F.col("reach")
    chunk_starts = F.sequence(
        F.col("number") + 1, last_overlap_rank, F.lit(_MAX_OVERLAPS_PER_ROW)
    )
    overlap_ranks = F.sequence(
        chunk_start,
        F.least(chunk_start + (_MAX_OVERLAPS_PER_ROW - 1), last_overlap_rank),
    )
    earlier_sessions = (
        sessions.filter(last_overlap_rank > F.col("number"))
        .withColumn("first", F.explode(chunk_starts))
        .repartition(*SERIES_KEYS, "first")
        .select(
            "user_id",
            F.explode(overlap_ranks).alias("number"),
            F.col("session_id").alias("earlier_id"),
            F.col("end_ms").alias("earlier_end_ms"),
        )
    )
    return earlier_sessions.join(sessions, ["user_id", "number"]).select(
        "user_id",
        F.least("earlier_id", "session_id").alias("session_a"),
        F.greatest("earlier_id", "session_id").alias("session_b"),
        F.col("start_ms").alias("from_ms"),
        time_between("start_ms", F.least("earlier_end_ms", "end_ms")).alias(
            "overlap_ms"
        ),
    )


def link_users(readings: DataFrame) -> DataFrame:
    """Label each user with the minimum id and size of their connected component via shared sessions.

    Edges link each user to the session's minimum user id rather than to every other user.
    """
    session_id = F.nullif("session_id", F.lit("")).alias("session_id")
    user_sessions = checkpoint_frame(
        readings.dropna(subset="user_id").select("user_id", session_id).distinct()
    )
    min_user_agg = {"parent": (F.min, F.col("user_id"))}
    edges = (
        with_group_aggregates(
            user_sessions.dropna(), ["session_id"], min_user_agg, salt_by="user_id"
        )
        .select(F.col("user_id").alias("node"), "parent")
        .filter("parent < node")
    )
    members = (
        user_sessions.select("user_id", F.col("user_id").alias("group_id"))
        .union(find_component_roots(edges))
        .groupBy("user_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    size_agg = {"group_size": (F.sum, F.lit(1))}
    members_with_size = with_group_aggregates(
        members, ["group_id"], size_agg, salt_by="user_id"
    )
    return members_with_size.select("user_id", "group_id", "group_size")


def _rank_sessions(readings: DataFrame) -> DataFrame:
    """Return each session's span, start rank (`number`) and last rank to start by its end (`reach`)."""
    endpoints = F.posexplode(F.array("start_ms", "end_ms")).alias("is_end", "at_ms")
    events = (
        filter_keyed_records(readings)
        .filter(F.col("session_id") != "")
        .groupBy(*SERIES_KEYS)
        .agg(F.min("time_ms").alias("start_ms"), F.max("time_ms").alias("end_ms"))
        .select(*SERIES_KEYS, endpoints)
    )
    order_cols = ["at_ms", "is_end", "session_id"]
    start_count_agg = {"started": (F.sum, 1 - F.col("is_end"))}
    return (
        with_preceding_aggregates(
            events, ["user_id"], order_cols, start_count_agg, [MINUTE_MS]
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("at_ms").alias("start_ms"),
            F.max("at_ms").alias("end_ms"),
            (F.min(F.zeroifnull("started")) + 1).alias("number"),
            F.max("started").alias("reach"),
        )
    )


def _span_aggregates() -> list[Column]:
    return [
        F.sum("n_records").alias("n_records"),
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.max("last_arrival_ms").alias("last_arrival_ms"),
    ]
