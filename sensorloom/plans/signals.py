"""Jobs that turn raw recordings into signals and features for activity recognition."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import behaviour, signals
from sensorloom.operators.samples import get_light_samples, motion_samples
from sensorloom.plans import sql
from sensorloom.schemas import MOTION_SENSORS
from sensorloom.sources.inputs import read_readings
from sensorloom.sources.tables import get_job_dataset, save


def align_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the unsynchronized sensors to each accelerometer reading, as in an as-of join.

    Motion readings are forward-filled for up to 0.5 s and light readings for up to 5 s. Future
    readings are never used.
    """
    return signals.align(read_readings(spark, data_dir))


ALIGNED_SENSORS_SQL = f"""
WITH {sql.READINGS}, kept AS (
    SELECT * FROM records WHERE vals IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY sensor, user_id, session_id, time_ms)
)
SELECT user_id, session_id, a.time_ms, a.vals AS accel_vals,
    if(a.time_ms - g.time_ms <= 500, g.vals, NULL) AS gyro_vals,
    if(a.time_ms - n.time_ms <= 500, n.vals, NULL) AS linear_vals,
    if(a.time_ms - l.time_ms <= 5000, l.vals, NULL) AS light_vals
FROM (FROM kept WHERE sensor = 'accelerometer') a
ASOF LEFT JOIN (FROM kept WHERE sensor = 'gyroscope') g USING (user_id, session_id, time_ms)
ASOF LEFT JOIN (FROM kept WHERE sensor = 'light') l USING (user_id, session_id, time_ms)
ASOF LEFT JOIN (FROM kept WHERE sensor = 'linear_acceleration') n
    USING (user_id, session_id, time_ms)"""


def resample_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample accelerometer recordings to a 10 Hz grid, so that different phones can be compared.

    Gaps longer than one second are not interpolated.
    """
    return signals.resample(_read_motion_samples(spark, data_dir, "accelerometer"))


RESAMPLED_SQL = f"""
WITH {sql.SAMPLES}, pairs AS (
    SELECT *, lag({{t: time_ms, x: x, y: y, z: z}})
        OVER (PARTITION BY user_id, session_id ORDER BY time_ms) AS p
    FROM samples WHERE sensor = 'accelerometer'
), points AS (
    SELECT *, unnest(range({sql.floor_to("p.t", 100)} + 100, time_ms, 100)) AS grid_ms
    FROM pairs WHERE time_ms - p.t <= 1000
)
SELECT user_id, session_id, time_ms AS grid_ms, x, y, z, false AS interpolated
FROM pairs WHERE time_ms % 100 = 0
UNION ALL
SELECT user_id, session_id, grid_ms, p.x + (x - p.x) * (grid_ms - p.t) / (time_ms - p.t),
    p.y + (y - p.y) * (grid_ms - p.t) / (time_ms - p.t),
    p.z + (z - p.z) * (grid_ms - p.t) / (time_ms - p.t), true
FROM points"""


def motion_window_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accelerometer features for models, over two-second windows sliding every second."""
    features = signals.compute_window_features(
        _read_motion_samples(spark, data_dir, "accelerometer")
    )
    return save(
        features.drop("sensor"), get_job_dataset(spark, out_dir) / "motion_features"
    )


WINDOW_FEATURES_SQL = f"""
WITH {sql.SAMPLES}, members AS (
    SELECT *, {sql.floor_to("time_ms", 1000)} - unnest([0, 1000]) AS window_ms
    FROM samples WHERE sensor = 'accelerometer'
), changes AS (
    SELECT *, abs(magnitude - lag(magnitude)
        OVER (PARTITION BY user_id, session_id, window_ms ORDER BY time_ms)) AS change
    FROM members
)
SELECT user_id, session_id, window_ms, count(*) AS n_samples,
    avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z, avg(magnitude) AS mean_mag,
    stddev_pop(magnitude) AS std_mag, max(magnitude) AS max_mag, avg(change) AS mean_change
FROM changes GROUP BY ALL HAVING count(*) >= 8"""


def dominant_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dominant frequency from 0.5 to 3 Hz, such as a step cadence, per 4 s window."""
    return signals.find_dominant_frequencies(
        _read_motion_samples(spark, data_dir, "accelerometer")
    )


DOMINANT_FREQUENCY_SQL = f"""
WITH {sql.SAMPLES}, centred AS (
    SELECT user_id, session_id, time_ms, {sql.floor_to("time_ms", 4000)} AS window_ms,
        magnitude - avg(magnitude) OVER (PARTITION BY user_id, session_id, window_ms) AS d
    FROM samples WHERE sensor = 'accelerometer'
), spectrum AS (
    SELECT user_id, session_id, window_ms, f, count(*) AS n_samples,
        2 / count(*) * sqrt(sum(d * cos(2 * pi() * f * (time_ms - window_ms) / 1000)) ** 2
            + sum(d * sin(2 * pi() * f * (time_ms - window_ms) / 1000)) ** 2) AS strength,
        max(strength) OVER (PARTITION BY user_id, session_id, window_ms) AS peak
    FROM (SELECT *, unnest(range(2, 13)) / 4 AS f FROM centred)
    GROUP BY user_id, session_id, window_ms, f HAVING count(*) >= 16
)
SELECT user_id, session_id, window_ms, n_samples,
    min(f) FILTER (peak >= 1e-6 AND strength >= peak - 1e-9) AS frequency_hz,
    max(if(peak >= 1e-6, peak, 0)) AS amplitude
FROM spectrum GROUP BY ALL"""


def step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate steps and time on foot per recording from the accelerometer's dominant frequency."""
    return behaviour.steps(_read_motion_samples(spark, data_dir, "accelerometer"))


STEP_COUNTS_SQL = f"""
SELECT user_id, session_id, 4000 * count(*) AS judged_ms, 4000 * count(cadence) AS on_foot_ms,
    coalesce(4 * sum(cadence), 0)::BIGINT AS n_steps, 60 * avg(cadence) AS steps_per_minute
FROM (
    SELECT *, if(frequency_hz >= 1.25 AND amplitude >= 1, frequency_hz, NULL) AS cadence
    FROM ({DOMINANT_FREQUENCY_SQL})
)
GROUP BY user_id, session_id"""


def phone_postures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long the phone was face up, face down, upright or sideways in each recording."""
    return behaviour.postures(_read_motion_samples(spark, data_dir, "accelerometer"))


POSTURES_SQL = f"""
WITH {sql.SAMPLES}, seconds AS (
    SELECT user_id, session_id, avg(x) AS gx, avg(y) AS gy, avg(z) AS gz,
        0.8 * sqrt(gx * gx + gy * gy + gz * gz) AS most
    FROM samples WHERE sensor = 'accelerometer'
    GROUP BY user_id, session_id, {sql.floor_to("time_ms", 1000)}
)
SELECT user_id, session_id, CASE
    WHEN abs(gx) > most THEN 'sideways'
    WHEN abs(gy) > most THEN if(gy > 0, 'upright', 'upside_down')
    WHEN abs(gz) > most THEN if(gz > 0, 'face_up', 'face_down')
    ELSE 'tilted' END AS posture, count(*) AS n_seconds
FROM seconds GROUP BY ALL"""


def gravity_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split accelerometer samples into gravity and linear acceleration.

    This is for phones without a linear acceleration feed. Gravity is estimated by a low-pass filter
    with a time constant of 0.8 s, which resets after a gap of 5 s.
    """
    return signals.separate_gravity(
        _read_motion_samples(spark, data_dir, "accelerometer")
    )


def movement_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment recordings into still and moving episodes.

    Uses a fixed threshold of 1 m/s2, so no labels or model are needed.
    """
    return signals.segment_by_movement(
        _read_motion_samples(spark, data_dir, "linear_acceleration")
    )


MOVEMENT_EPISODES_SQL = f"""
WITH {sql.SAMPLES}, seconds AS (
    SELECT user_id, session_id, {sql.floor_to("time_ms", 1000)} AS second_ms,
        avg(magnitude) >= 1 AS moving, count(*) AS n
    FROM samples WHERE sensor = 'linear_acceleration' GROUP BY ALL
), islands AS (
    SELECT *, second_ms - 1000 * row_number()
        OVER (PARTITION BY user_id, session_id, moving ORDER BY second_ms) AS island
    FROM seconds
)
SELECT user_id, session_id, min(second_ms) AS start_ms, max(second_ms) + 1000 AS end_ms, moving,
    sum(n)::BIGINT AS n_samples
FROM islands GROUP BY user_id, session_id, moving, island"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck motion sensors: eight or more consecutive samples with the same vector."""
    return signals.find_constant_runs(
        _read_motion_samples(spark, data_dir, *MOTION_SENSORS)
    )


CONSTANT_RUNS_SQL = f"""
WITH {sql.SAMPLES}, islands AS (
    SELECT *, row_number() OVER (PARTITION BY sensor, user_id, session_id ORDER BY time_ms)
        - row_number() OVER (PARTITION BY sensor, user_id, session_id, x, y, z ORDER BY time_ms)
        AS island
    FROM samples WHERE sensor <> 'light'
)
SELECT sensor, user_id, session_id, min(time_ms) AS start_ms, max(time_ms) AS end_ms,
    count(*) AS n_samples
FROM islands GROUP BY sensor, user_id, session_id, x, y, z, island HAVING count(*) >= 8"""


def light_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's mean light level and its time in the dark and in bright light.

    Samples are weighted by duration, because the sensor reports at irregular intervals.
    """
    return signals.compute_light_exposure(
        get_light_samples(read_readings(spark, data_dir, ["light"]))
    )


LIGHT_EXPOSURE_SQL = f"""
WITH {sql.READINGS}, levels AS (
    SELECT user_id, session_id, time_ms, vals[1]::DOUBLE AS lux FROM records
    WHERE sensor = 'light' AND len(vals) = 1 AND isfinite(vals[1]) AND vals[1] >= 0
    QUALIFY seq = min(seq) OVER (PARTITION BY user_id, session_id, time_ms)
), held AS (
    SELECT *, least(5000, lead(time_ms, 1, time_ms)
        OVER (PARTITION BY user_id, session_id ORDER BY time_ms) - time_ms) AS ms
    FROM levels
)
SELECT user_id, session_id, count(*) AS n_samples, sum(ms)::BIGINT AS covered_ms,
    sum(if(lux < 10, ms, 0))::BIGINT AS dark_ms, sum(if(lux >= 1000, ms, 0))::BIGINT AS bright_ms,
    sum(lux * ms) / nullif(sum(ms), 0) AS mean_lux
FROM held GROUP BY user_id, session_id"""


def _read_motion_samples(
    spark: SparkSession, data_dir: str, *sensors: str
) -> DataFrame:
    return motion_samples(read_readings(spark, data_dir, sensors))
