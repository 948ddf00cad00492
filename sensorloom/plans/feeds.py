"""Jobs that maintain the stored readings: merging, cleaning, backfilling and archiving feeds."""

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.times import utc_day
from sensorloom.operators import feeds
from sensorloom.plans import sql
from sensorloom.schemas import SENSORS, SOURCED_READINGS
from sensorloom.session import checkpoint_frame
from sensorloom.sources.inputs import (
    validate_feed,
    get_input_dataset,
    read_archive,
    read_readings,
)
from sensorloom.sources.tables import SnapshotTable, get_job_dataset, save

# Avro schema for the archive. No field is nullable; sensor and day are partition columns.
ARCHIVE_SCHEMA = {
    "type": "record",
    "name": "ArchivedReading",
    "fields": [
        {"name": "seq", "type": "long"},
        {"name": "user_id", "type": "string"},
        {"name": "time_ms", "type": "long"},
        {"name": "session_id", "type": "string", "default": ""},
        {"name": "vals", "type": {"type": "array", "items": "float"}},
        {"name": "arrival_ms", "type": "long"},
    ],
}


def consolidate_sensors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the four feeds into the `all_sensors` table, partitioned by sensor.

    Nothing is filtered or deduplicated. A missing feed or type mismatch fails before any write.
    """
    for sensor in SENSORS:
        validate_feed(spark, get_input_dataset(data_dir, sensor))
    readings = read_readings(spark, data_dir)
    return save(readings, get_job_dataset(spark, out_dir) / "all_sensors", ["sensor"])


ALL_SENSORS_SQL = f"WITH {sql.READINGS} SELECT * FROM readings"


def validate_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split readings into `clean` and `quarantine` tables and return rejected rows with reasons.

    A valid reading has a user ID, a timestamp, and exactly one finite value per sensor axis. The
    `failure_counts` table reports the number of failures per check.
    """
    out = get_job_dataset(spark, out_dir)
    validated = feeds.with_failure_reasons(read_readings(spark, data_dir))
    is_valid = F.array_size("reasons") == 0
    save(validated.filter(is_valid).drop("reasons"), out / "clean", ["sensor"])
    rejected_rows = save(validated.filter(~is_valid), out / "quarantine")
    save(feeds.count_failure_reasons(rejected_rows), out / "failure_counts")
    return rejected_rows.select("sensor", "seq", "user_id", "reasons")


INVALID_READINGS_SQL = f"""
WITH {sql.READINGS}, checked AS (
    SELECT sensor, seq, user_id, list_filter([
        if(user_id IS NULL, 'no_key', NULL),
        if(time_ms IS NULL, 'tombstone', NULL),
        if(time_ms IS NOT NULL AND len(vals) IS DISTINCT FROM if(sensor = 'light', 1, 3),
            'bad_length', NULL),
        if(time_ms IS NOT NULL AND len(list_filter(vals, lambda v: isfinite(v))) < len(vals),
            'not_finite', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM readings
)
SELECT * FROM checked WHERE len(reasons) > 0"""


def dedupe_resends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate records redelivered by the broker and write the first arrival of each.

    Records with the same timestamp but different values are not duplicates.
    """
    deduplicated = feeds.first_arrivals(read_readings(spark, data_dir))
    return save(
        deduplicated,
        get_job_dataset(spark, out_dir) / "deduplicated_readings",
        ["sensor"],
    )


FIRST_ARRIVALS_SQL = f"""
WITH {sql.READINGS}
SELECT *, count(*) OVER copies AS n_copies, max(arrival_ms) OVER copies AS last_arrival_ms
FROM readings WHERE time_ms IS NOT NULL
WINDOW copies AS (PARTITION BY sensor, user_id, session_id, time_ms,
    list_transform(vals, lambda v: v + 0)::VARCHAR)
QUALIFY row_number() OVER (copies ORDER BY arrival_ms, seq) = 1"""


def latest_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest reading by arrival time per sensor and user, for current-value displays.

    As in log compaction, a user is removed from a feed if their latest record is a tombstone.
    """
    latest = feeds.latest_per_user(read_readings(spark, data_dir))
    return save(latest, get_job_dataset(spark, out_dir) / "latest_readings")


LATEST_READINGS_SQL = f"""
WITH {sql.READINGS}
SELECT * FROM sightings
QUALIFY row_number() OVER (PARTITION BY sensor, user_id ORDER BY arrival_ms DESC, seq DESC) = 1
    AND time_ms IS NOT NULL"""


def conform_legacy_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Conform the legacy archive to the `all_sensors` schema so that current jobs can read it.

    Rows without a known sensor are written to the `quarantine` table.
    """
    out = get_job_dataset(spark, out_dir)
    archive = read_archive(spark, data_dir)
    save(archive.filter(~feeds.is_known_sensor()), out / "quarantine")
    return save(
        archive.filter(feeds.is_known_sensor()), out / "conformed_readings", ["sensor"]
    )


_ARCHIVE = f"""
archive AS (
    SELECT lower(sensor) AS sensor, seq, user_id, time_ms,
        if(time_ms IS NULL, NULL, '') AS session_id, vals, time_ms AS arrival_ms
    FROM legacy_readings
    WHERE regexp_full_match(sensor, '[A-Za-z_]+') AND lower(sensor) IN {SENSORS}
)"""

CONFORMED_ARCHIVE_SQL = f"WITH {_ARCHIVE} SELECT * FROM archive"


def merge_legacy_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the `all_sensors` table with missing readings from the archive.

    If the table does not exist in `out_dir`, it is first built from the feeds. Existing rows are
    never rewritten, and the insert is atomic. The `origin` column distinguishes 'feed' rows from
    'legacy' rows. Archive rows without a valid join key (sensor, user and time) are written to the
    `quarantine` table.
    """
    out = get_job_dataset(spark, out_dir)
    table = SnapshotTable(out / "all_sensors", SOURCED_READINGS, ["sensor"])
    if table.version(spark) is None:
        table.replace(
            read_readings(spark, data_dir).withColumn("origin", F.lit("feed"))
        )

    archive = read_archive(spark, data_dir)
    rejected_rows = archive.withColumn(
        "reason", feeds.backfill_rejection_reason()
    ).dropna(subset="reason")
    save(rejected_rows, out / "quarantine")
    missing_readings = feeds.find_missing_readings(table.read(spark), archive)
    table.insert(
        checkpoint_frame(missing_readings.withColumn("origin", F.lit("legacy")))
    )
    # A table written by `consolidate_sensors` has no `origin` column, so default to 'feed'.
    return table.read(spark).fillna("feed", "origin")


BACKFILLED_READINGS_SQL = f"""
WITH {sql.READINGS}, {_ARCHIVE}
SELECT 'feed' AS origin, * FROM readings
UNION ALL
SELECT 'legacy', * FROM archive ANTI JOIN readings USING (sensor, user_id, time_ms)
WHERE user_id IS NOT NULL AND time_ms IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY sensor, user_id, time_ms)"""


def avro_archive_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the feeds as Avro files partitioned by sensor and day, then read them back.

    Rows that violate the strict Avro schema are written to the `quarantine` table, so none is lost.
    """
    out = get_job_dataset(spark, out_dir)
    readings = read_readings(spark, data_dir)
    matches_schema = (
        F.col("user_id").isNotNull()
        & F.col("time_ms").isNotNull()
        & feeds.is_valid_avro_array()
    )
    save(readings.filter(~matches_schema), out / "quarantine")

    options = {"avroSchema": json.dumps(ARCHIVE_SCHEMA)}
    archive = replace(out / "archive", format="avro", options=options)
    partition_cols = ["sensor", "day"]
    # Rebalance so that small partitions produce one file and large ones are split across tasks.
    records = readings.filter(matches_schema).withColumn("day", utc_day("arrival_ms"))
    return save(records.hint("rebalance", *partition_cols), archive, partition_cols)


ARCHIVED_READINGS_SQL = f"""
WITH {sql.READINGS}
SELECT *, {sql.day("arrival_ms")} AS day FROM records WHERE list_count(vals) = len(vals)"""
