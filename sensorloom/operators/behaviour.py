"""Rule-based step counting and phone orientation detection from accelerometer data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import SECOND_MS, floor_div
from sensorloom.functions.vectors import AXES, euclidean_length
from sensorloom.operators.signals import find_dominant_frequencies
from sensorloom.schemas import SERIES_KEYS

# Minimum dominant frequency (Hz) and amplitude (m/s2) for a window to count as gait.
MIN_CADENCE_HZ = 1.25
MIN_STEP_AMPLITUDE = 1.0

# Posture labels for positive and negative gravity readings along each phone axis.
POSTURES = {
    "x": ("sideways", "sideways"),
    "y": ("upright", "upside_down"),
    "z": ("face_up", "face_down"),
}
# Minimum fraction of gravity along an axis, which allows a tilt of about 37 degrees.
MIN_AXIS_SHARE = 0.8

_GAIT_WINDOW_MS = 4_000


def steps(samples: DataFrame) -> DataFrame:
    """Return each recording's evaluated time, time on foot, step count and steps per minute.

    Steps are estimated as cadence times window length, which, unlike peak counting, works at a 5 Hz
    sample rate. Windows with too few samples to estimate a frequency are excluded.
    """
    frequency_hz = F.col("frequency_hz")
    is_gait = (frequency_hz >= MIN_CADENCE_HZ) & (
        F.col("amplitude") >= MIN_STEP_AMPLITUDE
    )
    cadence = F.when(is_gait, frequency_hz)
    n_steps = F.round(F.zeroifnull(F.sum(cadence)) * (_GAIT_WINDOW_MS / SECOND_MS))
    return (
        find_dominant_frequencies(samples, _GAIT_WINDOW_MS)
        .groupBy(*SERIES_KEYS)
        .agg(
            (F.count("*") * _GAIT_WINDOW_MS).alias("judged_ms"),
            (F.count(cadence) * _GAIT_WINDOW_MS).alias("on_foot_ms"),
            n_steps.cast("long").alias("n_steps"),
            (F.avg(cadence) * 60).alias("steps_per_minute"),
        )
    )


def postures(samples: DataFrame) -> DataFrame:
    """Count the seconds per recording in each of `POSTURES`, or 'tilted' if no axis is aligned.

    Averaging over one second cancels out most movement, leaving the direction of gravity.
    """
    threshold = euclidean_length(*map(F.col, AXES)) * MIN_AXIS_SHARE
    axis_postures = [
        F.when(F.col(axis) > threshold, positive_label).when(
            F.col(axis) < -threshold, negative_label
        )
        for axis, (positive_label, negative_label) in POSTURES.items()
    ]
    return (
        samples.groupBy(*SERIES_KEYS, floor_div("time_ms", SECOND_MS))
        .agg(*(F.avg(axis).alias(axis) for axis in AXES))
        .groupBy(
            *SERIES_KEYS, F.coalesce(*axis_postures, F.lit("tilted")).alias("posture")
        )
        .agg(F.count("*").alias("n_seconds"))
    )
