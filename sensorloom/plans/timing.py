"""Jobs that monitor sampling quality, delivery latency and device clock drift."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import timing
from sensorloom.plans import sql
from sensorloom.sources.inputs import read_readings

_INTERVALS = f"""{sql.READINGS}, intervals AS (
    SELECT *, time_ms - lag(time_ms)
        OVER (PARTITION BY sensor, user_id, session_id ORDER BY time_ms) AS ms
    FROM (SELECT DISTINCT sensor, user_id, session_id, time_ms FROM records)
), rates AS (
    SELECT sensor, user_id, session_id, count(*) AS n_samples,
        list_sort(list(ms))[(count(ms) + 1) // 2] AS median_ms,
        list_sort(list(ms))[(95 * count(ms) + 99) // 100] AS p95_ms, max(ms) AS max_ms
    FROM intervals GROUP BY sensor, user_id, session_id
)"""


def sampling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sampling rate and jitter per sensor and recording."""
    return timing.compute_sampling_rates(
        timing.sample_times(read_readings(spark, data_dir))
    )


SAMPLING_RATES_SQL = (
    f"WITH {_INTERVALS} SELECT *, 1000 / median_ms AS rate_hz FROM rates"
)


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than five times the median sampling interval in a sensor's recording.

    other_samples is 0 if the whole device paused, and positive if only this sensor failed.
    """
    return timing.find_dropouts(read_readings(spark, data_dir))


DROPOUTS_SQL = f"""
WITH {_INTERVALS}, holes AS (
    SELECT sensor, user_id, session_id, time_ms - ms AS from_ms, time_ms AS to_ms, median_ms
    FROM intervals JOIN rates USING (sensor, user_id, session_id) WHERE ms > 5 * median_ms
)
SELECT h.*, count(o.time_ms) AS other_samples
FROM holes h LEFT JOIN intervals o ON o.user_id = h.user_id AND o.session_id = h.session_id
    AND o.sensor <> h.sensor AND o.time_ms > from_ms AND o.time_ms < to_ms
GROUP BY ALL"""


def delivery_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of device-to-broker latency, for tuning lateness thresholds."""
    return timing.compute_lag_percentiles(read_readings(spark, data_dir))


LAG_PERCENTILES_SQL = f"""
WITH {sql.READINGS}, sorted AS (
    SELECT sensor, {sql.day("arrival_ms")} AS day, count(*) AS n,
        count(*) FILTER (arrival_ms < time_ms) AS n_negative,
        list_sort(list(arrival_ms - time_ms)) AS lags
    FROM readings WHERE time_ms IS NOT NULL GROUP BY ALL
)
SELECT sensor, day, n AS n_records, n_negative, lags[1] AS min_ms,
    lags[(50 * n + 99) // 100] AS p50_ms, lags[(95 * n + 99) // 100] AS p95_ms,
    lags[(99 * n + 99) // 100] AS p99_ms, lags[n] AS max_ms
FROM sorted"""


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that arrived out of order within their recording, with their lateness."""
    late_df = timing.find_out_of_order_records(read_readings(spark, data_dir))
    return late_df.select(
        "sensor", "seq", "user_id", "session_id", "time_ms", "behind_ms"
    )


LATE_READINGS_SQL = f"""
WITH {sql.READINGS}
SELECT sensor, seq, user_id, session_id, time_ms,
    max(time_ms) OVER (PARTITION BY sensor, user_id, session_id ORDER BY arrival_ms, seq) - time_ms
        AS behind_ms
FROM records QUALIFY behind_ms > 0"""


def clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how far each user's device clock lags the broker's, and its drift per day."""
    return timing.clock_offsets(read_readings(spark, data_dir))


CLOCK_DRIFT_SQL = f"""
WITH {sql.READINGS}, days AS (
    SELECT user_id, {sql.day("arrival_ms")} AS day, min(arrival_ms - time_ms) AS lag
    FROM records GROUP BY ALL
), drifts AS (
    SELECT user_id,
        list_sort(list((b.lag - a.lag) / (b.day - a.day)))[(count(*) + 1) // 2] AS drift
    FROM days a JOIN days b USING (user_id) WHERE a.day < b.day GROUP BY user_id
)
SELECT user_id, count(*) AS n_days, list_sort(list(lag))[(count(*) + 1) // 2] AS lag_ms,
    any_value(drift) AS drift_ms_per_day
FROM days LEFT JOIN drifts USING (user_id) GROUP BY user_id"""
