"""Jobs that restore and resume the per-user counters saved by an earlier run of the service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators import saved_state
from sensorloom.operators.counters import with_counters
from sensorloom.plans import sql
from sensorloom.sources.inputs import read_input, read_readings
from sensorloom.sources.loads import load_by_day
from sensorloom.sources.tables import SnapshotTable, get_job_dataset, save


def restore_user_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the state changelog into the user_state table, with one row per non-deleted user.

    Elapsed seconds are saved as text and parsed to a number, or to null if they are malformed.
    """
    states = _read_latest_states(spark, data_dir).select(
        "user_id",
        "entry_id",
        "record_count",
        "elapsed_cs",
        "clock",
        "prev_ms",
        "session_id",
    )
    return save(states, get_job_dataset(spark, out_dir) / "user_state")


RESTORED_STATE_SQL = f"""
WITH {sql.SAVED_STATES}
SELECT user_id, entry_id, record_count, elapsed_cs, clock, prev_ms, session_id
FROM last_entries WHERE saved IS NOT NULL"""


def resume_session_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume counters from each user's saved state, so that a restart does not split a recording.

    If a user's latest state is invalid, it goes to the quarantine table and their counters reset.
    """
    out = get_job_dataset(spark, out_dir)
    states = _read_latest_states(spark, data_dir)
    save(
        states.filter("NOT usable").select("entry_id", "user_id", "saved"),
        out / "quarantine",
    )
    stats = with_counters(
        read_readings(spark, data_dir), saved_state.to_initial_states(states)
    )
    columns = "sensor", "seq", "user_id", "record_count", "elapsed_cs", "resumed"
    return save(stats.select(*columns), out / "stats")


_RESUMED_COUNTERS = (
    f"{sql.SAVED_STATES}, {sql.READINGS}, {sql.counters(start='starts')}"
)

RESUMED_STATS_SQL = f"""
WITH {_RESUMED_COUNTERS}
SELECT sensor, seq, user_id, record_count, elapsed_cs, saved_count IS NOT NULL AS resumed
FROM counters"""


def upsert_user_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days_per_load: int = 10,
    last_day: date | None = None,
) -> DataFrame:
    """Upsert into the user_state table, merging only unprocessed days of readings.

    The first run creates the table from the changelog. A nightly run then merges one day, and a
    backlog is processed `days_per_load` days at a time. The result does not depend on that number.
    Days after `last_day` are left for a later run. If it is omitted, the latest day is treated as
    incomplete and the next run reprocesses it.
    """
    restored = saved_state.to_initial_states(_read_latest_states(spark, data_dir))
    initial = restored.withColumn("origin", F.lit("kept"))
    table = SnapshotTable(
        get_job_dataset(spark, out_dir) / "user_state", initial.schema
    )
    readings = read_readings(spark, data_dir).drop("vals")
    merge = saved_state.merge_readings
    return load_by_day(table, initial, readings, merge, days_per_load, last_day).drop(
        "time_ms"
    )


CURRENT_STATE_SQL = f"""
WITH {_RESUMED_COUNTERS}
SELECT user_id, record_count, elapsed_cs, prev_ms, session_id, 'kept' AS origin
FROM starts ANTI JOIN records USING (user_id)
UNION ALL
SELECT user_id, record_count, elapsed_cs, arrival_ms, session_id,
    if(saved_count IS NULL, 'inserted', 'updated')
FROM counters
QUALIFY lead(seq) OVER (PARTITION BY user_id ORDER BY arrival_ms, sensor, seq) IS NULL"""


def state_changelog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved state against the previous one, to check the log is safe to restore.

    'start', 'step', 'reset' and 'deleted' are normal. 'replay' is a duplicate entry, 'unusable' a
    corrupt one, and 'broken' indicates a lost or altered update.
    """
    return saved_state.audit_state_transitions(
        read_input(spark, data_dir, "state_changelog")
    )


CHANGELOG_AUDIT_SQL = f"""
WITH {sql.SAVED_STATES}, paired AS (
    SELECT *, lag(usable, 1, false) OVER w AS follows, lag(saved) OVER w AS earlier,
        prev_ms::HUGEINT - lag(prev_ms) OVER w AS gap, elapsed_cs - lag(elapsed_cs) OVER w AS added
    FROM entries WINDOW w AS (PARTITION BY user_id ORDER BY entry_id)
)
SELECT entry_id, user_id, CASE
    WHEN saved IS NULL THEN 'deleted'
    WHEN NOT usable THEN 'unusable'
    WHEN NOT follows THEN 'start'
    WHEN saved = earlier THEN 'replay'
    WHEN gap >= 5000 AND record_count = 0 AND elapsed_cs = 0 THEN 'reset'
    WHEN gap < 5000 AND record_count - earlier.record_count = 1
        AND abs(added - {sql.ms_to_cs("gap")}) <= 1 THEN 'step'
    ELSE 'broken' END AS verdict
FROM paired"""


def _read_latest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_state.get_latest_states(read_input(spark, data_dir, "state_changelog"))
