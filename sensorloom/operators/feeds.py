"""Union, validate and compact the sensor feeds.

A row with a null user_id has no key, and a row with a null time_ms is a tombstone.
"""

import string
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.vectors import expected_length, has_non_finite, has_null
from sensorloom.schemas import READINGS, SENSORS

_LEGACY_JOIN_KEYS = ["time_ms", "sensor", "user_id"]


def consolidate(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming feeds, setting `sensor` to the name of each row's feed."""
    tagged_feeds = (
        feed.withColumn("sensor", F.lit(sensor)) for sensor, feed in feeds.items()
    )
    return with_default_session(reduce(DataFrame.unionByName, tagged_feeds)).select(
        READINGS.names
    )


def with_default_session(readings: DataFrame) -> DataFrame:
    """Default session_id, which older apps omit, to ''. Tombstones are left unchanged."""
    default = F.when(F.col("time_ms").isNotNull(), "")
    return readings.withColumn("session_id", F.coalesce("session_id", default))


def filter_keyed_records(readings: DataFrame) -> DataFrame:
    """Drop tombstones and rows with a null key."""
    return readings.filter("user_id IS NOT NULL AND time_ms IS NOT NULL")


def is_valid_avro_array(array_col: str = "vals") -> Column:
    """Check that an array and all its elements are non-null, as the Avro schema requires."""
    return F.col(array_col).isNotNull() & ~has_null(F.col(array_col))


def with_failure_reasons(readings: DataFrame) -> DataFrame:
    """Add `reasons`: the validation checks that a reading fails, empty if it is valid."""
    vals = F.col("vals")
    is_record = F.col("time_ms").isNotNull()
    checks = {
        "no_key": F.col("user_id").isNull(),
        "tombstone": ~is_record,
        "bad_length": is_record
        & ~F.array_size(vals).eqNullSafe(expected_length(F.col("sensor"))),
        "not_finite": is_record & has_non_finite(vals),
    }
    check_results = F.array(
        *(F.when(failed, reason) for reason, failed in checks.items())
    )
    # Most readings are valid, so only build the array when a check fails.
    reasons = F.when(
        reduce(or_, checks.values()), F.array_compact(check_results)
    ).otherwise(F.array())
    return readings.withColumn("reasons", reasons)


def count_failure_reasons(failures: DataFrame) -> DataFrame:
    """Count validation failures per sensor and reason."""
    reasons = failures.select("sensor", F.explode("reasons").alias("reason"))
    return reasons.groupBy("sensor", "reason").agg(F.count("*").alias("n_rows"))


def first_arrivals(readings: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the first arrival and adding n_copies and last_arrival_ms.

    Grouping treats NaN as equal to NaN and -0.0 as 0.0, so the first row's original values are kept
    separately from the grouping key. time_ms comes first in the key because Spark sorts fastest on
    the leading column.
    """
    return (
        readings.filter(F.col("time_ms").isNotNull())
        .groupBy("time_ms", "sensor", "user_id", "session_id", "vals")
        .agg(
            F.min(F.struct("arrival_ms", "seq", "vals")).alias("first"),
            F.count("*").alias("n_copies"),
            F.max("arrival_ms").alias("last_arrival_ms"),
        )
        .drop("vals")
        .select("*", "first.*")
        .select(*READINGS.names, "n_copies", "last_arrival_ms")
    )


def latest_per_user(readings: DataFrame) -> DataFrame:
    """Return the latest row per user and sensor, omitting it if it is a tombstone."""
    row = F.struct("arrival_ms", "seq", "time_ms", "session_id", "vals")
    return (
        readings.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "sensor")
        .agg(F.max(row).alias("last"))
        .select("sensor", "user_id", "last.*")
        .filter(F.col("time_ms").isNotNull())
        .select(READINGS.names)
    )


def conform_legacy(legacy_df: DataFrame) -> DataFrame:
    """Fill in the fields missing from legacy records read with the `READINGS` schema.

    arrival_ms defaults to the device timestamp. Only ASCII letters in `sensor` are lowercased.
    """
    sensor = F.translate("sensor", string.ascii_uppercase, string.ascii_lowercase)
    return with_default_session(legacy_df).withColumns(
        {"sensor": sensor, "arrival_ms": F.coalesce("arrival_ms", "time_ms")}
    )


def is_known_sensor() -> Column:
    """Check whether `sensor` is one of the four known feeds. The result is never null."""
    return F.coalesce(F.col("sensor").isin(*SENSORS), F.lit(False))


def backfill_rejection_reason() -> Column:
    """Return the reason an archived row cannot be matched to stored readings, or null if it can."""
    return (
        F.when(~is_known_sensor(), "unknown_sensor")
        .when(F.col("user_id").isNull(), "no_key")
        .when(F.col("time_ms").isNull(), "tombstone")
    )


def find_missing_readings(stored_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Return archived readings whose (sensor, user, time) key is not in `stored_df`.

    The row with the lowest seq is kept for each key. Both sides are deduplicated on the join key
    first, so resends cause no skew. If Spark estimates that the archive is small, it pushes down
    the semi-join, and very little of `stored_df` is shuffled.
    """
    candidates = (
        archive_df.filter(backfill_rejection_reason().isNull())
        .groupBy(_LEGACY_JOIN_KEYS)
        .agg(F.min(F.struct("seq", "session_id", "vals", "arrival_ms")).alias("first"))
    )
    stored_keys = stored_df.select(_LEGACY_JOIN_KEYS).distinct()
    matched_keys = stored_keys.join(candidates, _LEGACY_JOIN_KEYS, "left_semi")
    missing_df = candidates.join(matched_keys, _LEGACY_JOIN_KEYS, "left_anti")
    return missing_df.select(*_LEGACY_JOIN_KEYS, "first.*").select(READINGS.names)
