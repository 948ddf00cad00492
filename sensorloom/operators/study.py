"""Merge the feeds, a broker dump and the archive into one validated, deduplicated readings table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import SECOND_MS, floor_div
from sensorloom.functions.vectors import AXES, euclidean_length
from sensorloom.operators import feeds, messages
from sensorloom.operators.repeats import IS_UNIQUE, with_unique_flag
from sensorloom.schemas import SERIES_KEYS, SOURCED_READINGS
from sensorloom.session import checkpoint_frame

ORIGINS = ("feed", "message", "legacy")

_DEDUP_KEYS = ("time_ms", "sensor", *SERIES_KEYS)


def union_and_validate_sources(
    readings: DataFrame, decoded: DataFrame, archive: DataFrame
) -> DataFrame:
    """Union all three origins and add `reason`: each row's first failed validation check, or null.

    Message rows also include shard and log_offset, plus their raw bytes if they are malformed.
    """
    is_malformed = ~messages.is_valid_message()
    raw_cols = {
        name: F.when(is_malformed, F.col(name)) for name in messages.MESSAGE_COLUMNS
    }
    decoded = decoded.withColumns(
        raw_cols | {"reason": F.when(is_malformed, F.col("status"))}
    )
    dump_readings = messages.to_readings(
        decoded, "shard", "log_offset", "reason", *raw_cols
    )
    tagged_sources = (
        df.withColumn("origin", F.lit(origin))
        for origin, df in zip(ORIGINS, (readings, dump_readings, archive), strict=True)
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_sources
    )
    unknown_sensor_reason = F.when(~feeds.is_known_sensor(), "unknown_sensor")
    reason = F.coalesce("reason", unknown_sensor_reason, F.get("reasons", 0))
    return (
        feeds.with_failure_reasons(combined)
        .withColumn("reason", reason)
        .drop("reasons")
    )


def deduplicate_across_origins(valid_readings: DataFrame) -> DataFrame:
    """Keep the first `SOURCED_READINGS` row per sensor, recording and time, by origin precedence.

    Feeds take precedence over messages. The archive has no sessions, so it only backfills times
    missing from all of the user's recordings. A reading that is unique by sensor, user and time
    cannot conflict under either rule, and is kept without being shuffled.
    """
    readings = valid_readings.select(*SOURCED_READINGS.names, "shard", "log_offset")
    flagged = with_unique_flag(readings, ["time_ms", "sensor", "user_id"])
    candidates = checkpoint_frame(flagged.filter(~F.col(IS_UNIQUE)).drop(IS_UNIQUE))
    return (
        flagged.filter(IS_UNIQUE)
        .select(SOURCED_READINGS.names)
        .unionByName(_resolve_duplicates(candidates))
    )


def _resolve_duplicates(candidates: DataFrame) -> DataFrame:
    is_legacy = F.col("origin") == "legacy"
    precedence = F.struct("origin", "shard", "log_offset", "seq", "vals", "arrival_ms")
    non_legacy = candidates.filter(~is_legacy)
    first_per_key = non_legacy.groupBy(*_DEDUP_KEYS).agg(
        F.min(precedence).alias("first")
    )
    missing = feeds.find_missing_readings(non_legacy, candidates.filter(is_legacy))
    backfilled = missing.withColumn("origin", F.lit("legacy"))
    deduplicated = first_per_key.select(*_DEDUP_KEYS, "first.*").select(
        SOURCED_READINGS.names
    )
    return deduplicated.unionByName(backfilled)


def summarize_recordings(readings: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Return each recording's reading counts by origin, time span and seconds of movement.

    A second counts as moving if its mean linear acceleration magnitude is at least `threshold`.
    """
    magnitude = euclidean_length(*(F.get("vals", index) for index in range(len(AXES))))
    per_second = readings.groupBy(*SERIES_KEYS, floor_div("time_ms", SECOND_MS)).agg(
        *(F.count_if(F.col("origin") == origin).alias(origin) for origin in ORIGINS),
        F.min("time_ms").alias("start_ms"),
        F.max("time_ms").alias("end_ms"),
        F.avg(F.when(F.col("sensor") == "linear_acceleration", magnitude)).alias(
            "movement"
        ),
    )
    return per_second.groupBy(*SERIES_KEYS).agg(
        *(F.sum(origin).alias(f"n_{origin}") for origin in ORIGINS),
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.count_if(F.col("movement") >= threshold).alias("moving_seconds"),
    )
