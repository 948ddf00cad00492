"""Jobs that report exact and sketch-based traffic and participation metrics."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import sketches, usage
from sensorloom.plans import sql
from sensorloom.sources.inputs import read_readings
from sensorloom.sources.tables import get_job_dataset, save


def feed_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, null keys, tombstones and users by feed, hour and day; 'all' marks a total."""
    return usage.volume_rollup(read_readings(spark, data_dir))


VOLUME_ROLLUP_SQL = f"""
WITH {sql.READINGS}, by_sensor AS (
    SELECT * REPLACE (unnest([sensor, 'all']) AS sensor) FROM readings
), by_period AS (
    SELECT *, unnest([strftime(epoch_ms(arrival_ms), '%Y-%m-%d %H'),
        strftime(epoch_ms(arrival_ms), '%Y-%m-%d'), 'all']) AS period
    FROM by_sensor
)
SELECT sensor, period, count(*) AS n_rows, count(*) - count(user_id) AS n_keyless,
    count(*) - count(time_ms) AS n_tombstones, count(DISTINCT user_id) AS n_users
FROM by_period GROUP BY sensor, period"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, cumulative and rolling 7-day active users for each day."""
    return usage.count_active_users_per_day(read_readings(spark, data_dir))


DAILY_ACTIVE_USERS_SQL = f"""
WITH {sql.READINGS}, active AS (
    SELECT *, min(seen) OVER (PARTITION BY user_id) AS joined
    FROM (SELECT DISTINCT user_id, {sql.day("arrival_ms")} AS seen FROM sightings)
), calendar AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM active
)
SELECT day, count(*) FILTER (seen = day) AS active_users,
    count(*) FILTER (joined = day) AS new_users, count(DISTINCT user_id) AS known_users,
    count(DISTINCT user_id) FILTER (seen > day - 7) AS active_7d
FROM calendar JOIN active ON seen <= day GROUP BY day"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention: the share of each weekly cohort that is active in later weeks."""
    return usage.compute_weekly_retention(read_readings(spark, data_dir))


RETENTION_SQL = f"""
WITH {sql.READINGS}, users AS (
    SELECT user_id, list(DISTINCT date_trunc('week', {sql.day("arrival_ms")})::DATE) AS weeks
    FROM sightings GROUP BY user_id
), followed AS (
    SELECT *, list_min(weeks) AS cohort_week,
        unnest(generate_series(0, (max(list_max(weeks)) OVER () - list_min(weeks)) // 7))::INTEGER
            AS week_no
    FROM users
)
SELECT cohort_week, week_no, count(*) AS cohort_size,
    count(*) FILTER (list_contains(weeks, cohort_week + 7 * week_no)) AS n_active,
    n_active / cohort_size AS share
FROM followed GROUP BY cohort_week, week_no"""


def approx_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users and recordings per feed and day; 'all' marks a total.

    The sketches are saved to the daily_sketches table, so other date ranges can be queried
    without rescanning the feeds.
    """
    sketches_df = sketches.daily_sketches(read_readings(spark, data_dir))
    return sketches.estimate_distinct_counts(
        save(sketches_df, get_job_dataset(spark, out_dir) / "daily_sketches")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven quantiles of each sensor axis, for setting chart ranges and thresholds."""
    return sketches.estimate_value_quantiles(read_readings(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users who account for at least 1% of a feed) in bounded memory."""
    return sketches.find_heavy_hitters(read_readings(spark, data_dir))
