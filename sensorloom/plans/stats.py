"""Jobs that publish the session counters: running record count, elapsed time and rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.times import format_clock_time
from sensorloom.operators import counters
from sensorloom.operators.float32 import summarize_rounding_drift, with_float32_counters
from sensorloom.plans import sql
from sensorloom.sources.inputs import read_readings
from sensorloom.sources.tables import get_job_dataset, save

_READING_COLUMNS = ("sensor", "seq", "user_id")


def session_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the user's running record count, elapsed time and rate for every record.

    The counters cover all four sensors in arrival order and reset after five seconds of
    inactivity. A new session_id does not reset them.
    """
    stats_df = counters.stats_records(read_readings(spark, data_dir))
    return save(stats_df, get_job_dataset(spark, out_dir) / "stats").drop("arrival_ms")


SESSION_STATS_SQL = f"""
WITH {sql.COUNTERS} SELECT sensor, seq, user_id, {sql.PUBLISHED_FIELDS} FROM counters"""


def arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's burst number and arrival gap since the user's previous record."""
    counters_df = counters.with_counters(read_readings(spark, data_dir))
    return counters_df.select(*_READING_COLUMNS, "gap_ms", "burst_no")


ARRIVAL_GAPS_SQL = f"""
WITH {sql.COUNTERS} SELECT sensor, seq, user_id, gap_ms, burst_no FROM counters"""


def latest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest stats record without computing the earlier ones."""
    latest_df = counters.final_counters(read_readings(spark, data_dir))
    return counters.with_published_fields(latest_df).select(
        "user_id",
        "record_count",
        "clock",
        "time_sum_sec",
        "count_per_second",
        "session_id",
    )


LATEST_STATS_SQL = f"""
WITH {sql.COUNTERS}
SELECT user_id, {sql.PUBLISHED_FIELDS} FROM counters
QUALIFY lead(seq) OVER (PARTITION BY user_id ORDER BY arrival_ms, sensor, seq) IS NULL"""


def device_time_stats(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Paris"
) -> DataFrame:
    """Compute the counters in device event time, which is unaffected by network delays.

    The counters stay numeric, and the clock column is formatted in the study's time `zone`.
    """
    order_cols = ("time_ms", "sensor", "seq")
    return counters.with_counters(
        read_readings(spark, data_dir), order=order_cols
    ).select(
        *_READING_COLUMNS,
        "record_count",
        "elapsed_cs",
        counters.records_per_second().alias("rate"),
        format_clock_time(F.col("time_ms"), zone).alias("clock"),
    )


DEVICE_TIME_STATS_SQL = f"""
WITH {sql.READINGS}, {sql.counters(order="time_ms, sensor, seq")}
SELECT sensor, seq, user_id, record_count, elapsed_cs,
    100 * record_count / nullif(elapsed_cs, 0) AS rate,
    strftime(epoch_ms(time_ms) AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Paris', '%I:%M:%S:%g')
        AS clock
FROM counters"""


def session_stats_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counters with float32 rounding, for exact parity checks during a migration.

    `session_stats` uses exact integer arithmetic. A service that accumulates 32-bit floats can
    differ from it by 0.01 s after each gap that ends in 5 ms.
    """
    counters_df = with_float32_counters(read_readings(spark, data_dir))
    return counters_df.select(
        *_READING_COLUMNS, "record_count", "time_sum_sec", "count_per_second"
    )


def counter_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per user, the published records that differ between exact and float32 counters.

    Run before a migration to see whether consumers are affected, and by how many hundredths.
    """
    return summarize_rounding_drift(
        with_float32_counters(read_readings(spark, data_dir))
    )
