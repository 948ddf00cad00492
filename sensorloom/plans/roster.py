"""Jobs that track known users. Ids are compared exactly, and the empty string is a valid id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators import roster
from sensorloom.plans import sql
from sensorloom.session import checkpoint_frame
from sensorloom.sources.inputs import read_input, read_readings
from sensorloom.sources.tables import SnapshotTable, get_job_dataset, save


def user_roster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the user_ids table, with a snapshot of all users seen so far for each new user.

    A consumer needs only the latest record. The trade-off is that the output grows quadratically
    with the number of users, which `first_seen_users` avoids.
    """
    snapshots = roster.build_roster_snapshots(read_readings(spark, data_dir))
    return save(snapshots, get_job_dataset(spark, out_dir) / "user_ids")


ROSTER_SNAPSHOTS_SQL = f"""
WITH {sql.FIRST_ROWS}
SELECT row_number() OVER so_far AS roster_size, 0::BIGINT AS roster_key, arrival_ms AS time_ms,
    list_sort(list(user_id) OVER so_far) AS ids
FROM first_rows WINDOW so_far AS (ORDER BY arrival_ms, sensor, seq)"""


def first_seen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user once, with their first row, last arrival time and row count."""
    extra_aggs = F.max("arrival_ms").alias("last_ms"), F.count("*").alias("n_records")
    return roster.first_seen(read_readings(spark, data_dir), *extra_aggs)


FIRST_SEEN_USERS_SQL = f"""
WITH {sql.FIRST_ROWS}
SELECT user_id, f.arrival_ms AS first_ms, f.sensor AS first_sensor, f.seq AS first_seq,
    max(s.arrival_ms) AS last_ms, count(*) AS n_records
FROM first_rows f JOIN sightings s USING (user_id) GROUP BY ALL"""


def new_user_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each keyed row introduces a new user, with a running count of known users."""
    flagged = roster.with_new_user_flags(read_readings(spark, data_dir))
    return flagged.select("sensor", "seq", "user_id", "changed", "known_users")


NEW_USER_FLAGS_SQL = f"""
WITH {sql.READINGS}, flagged AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY arrival_ms, sensor, seq) = 1 AS changed
    FROM sightings
)
SELECT sensor, seq, user_id, changed,
    count(*) FILTER (changed) OVER (ORDER BY arrival_ms, sensor, seq) AS known_users
FROM flagged"""


def current_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record of all user ids, timestamped with the arrival of the last keyed row."""
    return roster.build_full_roster(read_readings(spark, data_dir))


CURRENT_ROSTER_SQL = f"""
WITH {sql.READINGS}
SELECT 0::BIGINT AS roster_key, coalesce(max(arrival_ms), 0) AS time_ms,
    count(DISTINCT user_id) AS n_users, coalesce(list_sort(list(DISTINCT user_id)), []) AS ids
FROM sightings"""


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the roster changelog (one entry per record) to entries that add or remove users."""
    return roster.get_membership_changes(
        read_input(spark, data_dir, "roster_changelog")
    )


ROSTER_CHANGES_SQL = """
WITH sets AS (
    SELECT entry_id, coalesce(roster.time_ms, 0) AS time_ms,
        coalesce(list_sort(list_distinct(roster.ids)), []) AS ids
    FROM roster_changelog WHERE roster IS NOT NULL
), paired AS (
    SELECT *, coalesce(lag(ids) OVER (ORDER BY entry_id), []) AS earlier FROM sets
)
SELECT entry_id, time_ms, ids,
    list_filter(ids, lambda id: NOT list_contains(earlier, id)) AS added,
    list_filter(earlier, lambda id: NOT list_contains(ids, id)) AS removed
FROM paired WHERE ids <> earlier"""


def resume_user_roster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume from a stopped service's last roster, emitting only the users missing from it.

    They are written to the new_users table. The updated roster is stored in the known_users table,
    one row per user, and the next run with the same `out_dir` resumes from it.
    """
    out = get_job_dataset(spark, out_dir)
    known_users = roster.explode_user_ids(
        roster.get_latest_entry(read_input(spark, data_dir, "roster_changelog"))
    )
    table = SnapshotTable(out / "known_users", known_users.schema)
    if table.version(spark) is None:
        table.replace(known_users)
    known_users = table.read(spark)

    seen_users = roster.first_seen(read_readings(spark, data_dir))
    new_users = checkpoint_frame(seen_users.join(known_users, "user_id", "left_anti"))
    numbered = roster.with_roster_size(new_users, known_users.count())
    columns = "user_id", F.col("first_ms").alias("time_ms"), "roster_size"
    stored = save(numbered.select(*columns), out / "new_users")
    table.insert(new_users)
    return stored


NEW_USERS_SQL = f"""
WITH {sql.FIRST_ROWS}, {sql.SAVED_USERS}
SELECT user_id, arrival_ms AS time_ms,
    (SELECT count(*) FROM known) + row_number() OVER (ORDER BY arrival_ms, sensor, seq)
        AS roster_size
FROM first_rows ANTI JOIN known USING (user_id)"""
