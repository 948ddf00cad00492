"""Jobs that analyse bursts: runs of a user's records that arrive less than five seconds apart."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import bursts
from sensorloom.plans import sql
from sensorloom.sources.inputs import read_readings


def recording_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each burst's time range, records, sessions, elapsed time and rate."""
    return bursts.summarise_bursts(read_readings(spark, data_dir))


RECORDING_BURSTS_SQL = f"""
WITH {sql.BURSTS}
SELECT * EXCLUDE (session_id), 1000 * n_records / nullif(end_ms - start_ms, 0) AS rate_hz
FROM bursts"""


def burst_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare burst statistics across inactivity gaps of 1 to 60 seconds to tune the threshold."""
    return bursts.sweep_thresholds(read_readings(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.READINGS}, tried AS (
    SELECT user_id, arrival_ms, unnest({list(bursts.SWEEP_THRESHOLDS_MS)}) AS threshold_ms,
        arrival_ms - lag(arrival_ms) OVER (PARTITION BY user_id ORDER BY arrival_ms) AS gap_ms
    FROM records
), numbered AS (
    SELECT *, count(*) FILTER (gap_ms >= threshold_ms)
        OVER (PARTITION BY threshold_ms, user_id ORDER BY arrival_ms) AS burst_no
    FROM tried
), bursts AS (
    SELECT threshold_ms, max(arrival_ms) - min(arrival_ms) AS length_ms, count(*) AS n
    FROM numbered GROUP BY threshold_ms, user_id, burst_no
)
SELECT threshold_ms::BIGINT AS threshold_ms, count(n) AS n_bursts,
    count(*) FILTER (n = 1) AS n_single, coalesce(sum(length_ms), 0)::BIGINT AS total_ms,
    coalesce(max(length_ms), 0) AS longest_ms, coalesce(max(n), 0) AS most_records
FROM unnest({list(bursts.SWEEP_THRESHOLDS_MS)}) AS thresholds(threshold_ms)
LEFT JOIN bursts USING (threshold_ms) GROUP BY threshold_ms"""


def daily_recording_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recording time per user and UTC day as a measure of compliance."""
    return bursts.recording_time_per_day(read_readings(spark, data_dir))


DAILY_RECORDING_TIME_SQL = f"""
WITH {sql.BURSTS}, pieces AS (
    SELECT user_id, burst_no, {sql.floor_to("arrival_ms", 86400000)} AS midnight, count(*) AS n
    FROM counters GROUP BY ALL
)
SELECT user_id, {sql.day("midnight")} AS day, sum(n)::BIGINT AS n_records, count(*) AS n_bursts,
    sum(least(end_ms, midnight + 86400000) - greatest(start_ms, midnight))::BIGINT AS recording_ms
FROM pieces JOIN bursts USING (user_id, burst_no) GROUP BY ALL"""


def concurrent_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently recording users per hour, for capacity planning."""
    return bursts.peak_concurrency(bursts.burst_spans(read_readings(spark, data_dir)))


PEAK_CONCURRENCY_SQL = f"""
WITH {sql.BURSTS}, clipped AS (
    SELECT start_ms, end_ms,
        unnest(generate_series({sql.floor_to("start_ms", 3600000)}, end_ms, 3600000)) AS hour_ms
    FROM bursts
), levels AS (
    SELECT hour_ms, greatest(c.start_ms, hour_ms) AS at_ms,
        (SELECT count(*) FROM bursts b
            WHERE greatest(c.start_ms, c.hour_ms) BETWEEN b.start_ms AND b.end_ms) AS level
    FROM clipped c
)
SELECT hour_ms, count(*) AS n_bursts, max(level) AS peak_users,
    first(at_ms ORDER BY level DESC, at_ms) AS peak_ms
FROM levels GROUP BY hour_ms"""
