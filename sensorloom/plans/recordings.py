"""Recording-level jobs. A recording is the readings of one user under one session_id."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import recordings
from sensorloom.plans import sql
from sensorloom.sources.inputs import read_readings
from sensorloom.sources.loads import load_by_day
from sensorloom.sources.tables import SnapshotTable, get_job_dataset


def upsert_recording_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days_per_load: int = 10,
    last_day: date | None = None,
) -> DataFrame:
    """Upsert into the recording_sessions catalogue, reading only unprocessed arrival days.

    An upload that arrives days late is merged into its recording's row. A backlog is processed
    `days_per_load` days at a time, and the result does not depend on that number. Days after
    `last_day` are left for a later run. If it is omitted, the latest day is treated as incomplete
    and the next run reprocesses it.
    """
    readings = read_readings(spark, data_dir).drop("seq", "vals")
    empty_catalogue = recordings.build_catalogue(readings.limit(0))
    table = SnapshotTable(
        get_job_dataset(spark, out_dir) / "recording_sessions", empty_catalogue.schema
    )
    merge = recordings.merge_into_catalogue
    return load_by_day(table, empty_catalogue, readings, merge, days_per_load, last_day)


RECORDING_CATALOGUE_SQL = f"""
WITH {sql.READINGS}
SELECT user_id, session_id, count(*) AS n_records, min(time_ms) AS start_ms,
    max(time_ms) AS end_ms, max(arrival_ms) AS last_arrival_ms,
    list_sort(list(DISTINCT sensor)) AS sensors, count(DISTINCT {sql.day("arrival_ms")}) AS n_days
FROM records GROUP BY user_id, session_id"""


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping recordings per user, which indicate shared accounts with inflated rates."""
    return recordings.find_overlapping_sessions(read_readings(spark, data_dir))


OVERLAPPING_SESSIONS_SQL = f"""
WITH {sql.READINGS}, spans AS (
    SELECT user_id, session_id, min(time_ms) AS start_ms, max(time_ms) AS end_ms
    FROM records WHERE session_id <> '' GROUP BY ALL
)
SELECT user_id, a.session_id AS session_a, b.session_id AS session_b,
    greatest(a.start_ms, b.start_ms) AS from_ms, least(a.end_ms, b.end_ms) - from_ms AS overlap_ms
FROM spans a JOIN spans b USING (user_id)
WHERE a.session_id < b.session_id AND overlap_ms >= 0"""


def linked_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids connected by shared session ids, since a retyped id counts as another user."""
    return recordings.link_users(read_readings(spark, data_dir))


LINKED_USERS_SQL = f"""
WITH RECURSIVE {sql.READINGS}, visits AS (
    SELECT DISTINCT user_id, nullif(session_id, '') AS session_id FROM sightings
), reached(user_id, other) AS (
    SELECT user_id, user_id FROM visits
    UNION
    SELECT r.user_id, b.user_id
    FROM reached r JOIN visits a ON a.user_id = r.other JOIN visits b USING (session_id)
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id"""
