"""Jobs that format and downsample readings for display."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import display
from sensorloom.operators.samples import motion_samples
from sensorloom.plans import sql
from sensorloom.sources.inputs import read_readings
from sensorloom.sources.tables import get_job_dataset, save


def rounded_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write linear acceleration as display-ready, ten-character strings.

    Values are converted via a 32-bit integer, which clamps magnitudes to 21.474836 and zeroes NaN.
    """
    rounded = display.round_readings(
        read_readings(spark, data_dir, ["linear_acceleration"])
    )
    table = get_job_dataset(spark, out_dir) / "linear_acceleration_rounded"
    return save(rounded.sortWithinPartitions("user_id"), table).drop("arrival_ms")


ROUNDED_READINGS_SQL = f"""
WITH {sql.READINGS}, rounded AS (
    SELECT *, list_transform(vals, lambda v: CASE
        WHEN isnan(v) THEN 0
        WHEN v > 22 THEN 2147483647
        WHEN v < -22 THEN -2147483648
        WHEN v IS NOT NULL
            THEN least(greatest(floor((v * 1e8::FLOAT)::DOUBLE + 0.5), -2147483648), 2147483647)
        END::FLOAT / 1e8::FLOAT) AS shown
    FROM readings WHERE sensor = 'linear_acceleration'
)
SELECT seq, user_id, time_ms, session_id,
    list_transform(shown, lambda v: if(v < 0, '-', ' ') || printf('%09.6f', abs(v))) AS formatted
FROM rounded"""


def unclamped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all four sensors without clamping, which would hide light levels and impact spikes."""
    formatted = display.with_unclamped_text(read_readings(spark, data_dir))
    return formatted.select("sensor", "seq", "user_id", "time_ms", "formatted")


UNCLAMPED_READINGS_SQL = f"""
WITH {sql.READINGS}
SELECT sensor, seq, user_id, time_ms, list_transform(vals, lambda v: CASE WHEN isfinite(v)
    THEN if(v::DOUBLE < -5e-9, '-', ' ')
        || if(abs(v) < 100, printf('%09.6f', abs(v)), format('{{:,.6f}}', abs(v)::DOUBLE))
    END) AS formatted
FROM readings"""


def clamp_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per sensor and day, the values that the ten-character format would misrepresent."""
    return display.summarise_clamp_losses(read_readings(spark, data_dir))


CLAMP_LOSSES_SQL = f"""
WITH {sql.READINGS}, elements AS (
    SELECT sensor, seq, {sql.day("arrival_ms")} AS day, unnest(list_append(vals, NULL)) AS v
    FROM readings
)
SELECT sensor, day, count(v) AS n_values, count(*) FILTER (isnan(v)) AS n_nan,
    count(*) FILTER (NOT isnan(v) AND abs(v)::DOUBLE > 21.474837) AS n_clamped,
    count(DISTINCT seq) FILTER (isnan(v) OR abs(v)::DOUBLE > 21.474837) AS n_rows_hit,
    max(abs(v)) FILTER (isfinite(v)) AS max_abs
FROM elements GROUP BY sensor, day"""


def display_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample linear acceleration to four points per axis and 5-second bucket, keeping peaks."""
    readings = read_readings(spark, data_dir, ["linear_acceleration"])
    return display.downsample(motion_samples(readings))


DOWNSAMPLED_SQL = f"""
WITH {sql.SAMPLES}, points AS (
    SELECT user_id, session_id, time_ms, unnest([0, 1, 2]) AS axis, unnest(vals) AS v
    FROM samples WHERE sensor = 'linear_acceleration'
)
SELECT user_id, session_id, {sql.floor_to("time_ms", 5000)} AS bucket_ms, axis,
    count(*) AS n_samples, arg_min(v, time_ms) AS first_val, arg_max(v, time_ms) AS last_val,
    min(v) AS min_val, first(time_ms ORDER BY v, time_ms) AS min_ms,
    max(v) AS max_val, first(time_ms ORDER BY v DESC, time_ms) AS max_ms
FROM points GROUP BY ALL"""
