"""Signal processing on recordings, in device time.

Unless documented otherwise, operators take the `motion_samples` of a single sensor.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorloom.functions.times import MINUTE_MS, SECOND_MS, floor_to, time_between
from sensorloom.functions.vectors import AXES, euclidean_length
from sensorloom.operators.feeds import filter_keyed_records
from sensorloom.operators.ordered import (
    SLICE,
    is_original,
    cumulative_frame,
    with_overlapping_slices,
    with_preceding_aggregates,
)
from sensorloom.operators.runs import collapse_runs
from sensorloom.schemas import SERIES_KEYS

# Maps each sensor to its output column in `align` and the maximum reading age in ms.
ALIGNED_SENSORS = {
    "accelerometer": ("accel_vals", 0),
    "gyroscope": ("gyro_vals", 500),
    "linear_acceleration": ("linear_vals", 500),
    "light": ("light_vals", 5_000),
}

# Candidate frequencies for `find_dominant_frequencies`, covering human movement cadences.
FREQUENCIES_HZ = tuple(quarters / 4 for quarters in range(2, 13))

GRAVITY_TIME_CONSTANT_MS = 800
GRAVITY_RESTART_MS = 5_000
# Without a restart the filter retains under 1e-10 of its state per minute, so after six minutes
# even the largest float has decayed below 1e-20.
_GRAVITY_MEMORY_SLICES = 6

DARK_BELOW_LUX = 10
BRIGHT_FROM_LUX = 1_000


def align(readings: DataFrame) -> DataFrame:
    """Align each accelerometer reading with every other sensor's latest reading within its max age.

    Emulates an as-of join by pivoting all four feeds onto one timeline per recording and
    forward-filling their values. The arrays are passed through without validation.
    """
    time = F.col("time_ms")
    timeline = (
        filter_keyed_records(readings)
        .filter(F.col("vals").isNotNull())
        .groupBy(time, *SERIES_KEYS)
        .agg(
            *(
                F.min_by("vals", F.when(F.col("sensor") == sensor, F.col("seq"))).alias(
                    name
                )
                for sensor, (name, _) in ALIGNED_SENSORS.items()
            )
        )
    )
    cumulative_window = cumulative_frame(_slice_window())

    def forward_fill(name: str, max_age_ms: int) -> Column:
        age = time - F.max(F.when(F.col(name).isNotNull(), time)).over(
            cumulative_window
        )
        return F.when(
            age <= max_age_ms, F.last(name, ignorenulls=True).over(cumulative_window)
        )

    max_ages = dict(ALIGNED_SENSORS.values())
    return (
        with_overlapping_slices(timeline, "time_ms", before=max(max_ages.values()))
        .withColumns(
            {name: forward_fill(name, age) for name, age in max_ages.items() if age}
        )
        .filter(is_original(time) & F.col("accel_vals").isNotNull())
        .select(*SERIES_KEYS, time, *max_ages)
    )


def resample(
    samples: DataFrame, step_ms: int = 100, max_gap_ms: int = 1_000
) -> DataFrame:
    """Resample the axes at multiples of `step_ms`, linearly interpolating gaps up to `max_gap_ms`."""
    time = F.col("time_ms")
    grid_time = F.col("grid_ms")
    prev_sample = F.col("before")
    gap = time - prev_sample.time_ms
    grid_points = _preceding_grid_times(
        step_ms, time, F.when(gap <= max_gap_ms, gap).otherwise(1)
    )
    fraction = (grid_time - prev_sample.time_ms) / (time - prev_sample.time_ms)

    def interpolate(axis: str) -> Column:
        start = prev_sample[axis].cast("double")
        end = F.col(axis).cast("double")
        return (
            F.when(grid_time == time, end)
            .otherwise(start + (end - start) * fraction)
            .alias(axis)
        )

    return (
        with_overlapping_slices(samples, "time_ms", before=max_gap_ms)
        .withColumn("before", F.lag(F.struct(time, *AXES)).over(_slice_window()))
        .filter(is_original(time))
        .withColumn("grid_ms", F.explode(grid_points))
        .select(
            *SERIES_KEYS,
            grid_time,
            *map(interpolate, AXES),
            (grid_time != time).alias("interpolated"),
        )
    )


def compute_window_features(
    samples: DataFrame,
    length_ms: int = 2_000,
    step_ms: int = 1_000,
    min_samples: int = 8,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Compute per-sensor axis and magnitude statistics over windows that slide by `step_ms`.

    Each window is computed in the slice where it starts. Samples are exploded into overlapping
    windows only after the shuffle. `extras` are additional aggregates over each window's samples.
    """
    time = F.col("time_ms")
    window_start = F.col("window_ms")
    sensor_window = _slice_window("sensor")
    magnitude_change = F.abs(
        F.col("magnitude") - F.lag("magnitude").over(sensor_window)
    )
    return (
        with_overlapping_slices(
            samples, "time_ms", after=length_ms - math.gcd(step_ms, MINUTE_MS)
        )
        .withColumns(
            {"before_ms": F.lag(time).over(sensor_window), "change": magnitude_change}
        )
        .withColumn(
            "window_ms",
            F.explode(_preceding_grid_times(step_ms, time, F.lit(length_ms))),
        )
        .filter(is_original(window_start))
        .groupBy(SLICE, "sensor", *SERIES_KEYS, window_start)
        .agg(
            F.count("*").alias("n_samples"),
            *(F.avg(axis).alias(f"mean_{axis}") for axis in AXES),
            F.avg("magnitude").alias("mean_mag"),
            F.stddev_pop("magnitude").alias("std_mag"),
            F.max("magnitude").alias("max_mag"),
            F.avg(F.when(F.col("before_ms") >= window_start, F.col("change"))).alias(
                "mean_change"
            ),
            *extras,
        )
        .filter(F.col("n_samples") >= min_samples)
        .drop(SLICE)
    )


def find_dominant_frequencies(
    samples: DataFrame,
    length_ms: int = 4_000,
    min_samples: int = 16,
    frequencies_hz: Sequence[float] = FREQUENCIES_HZ,
) -> DataFrame:
    """Find which of `frequencies_hz` dominates each window's magnitude signal, and its amplitude.

    The Fourier sums use actual sample timestamps, so irregular sampling needs no resampling. Ties
    resolve to the lowest frequency, and a flat signal yields a null frequency.
    """
    window_keys = ["window_ms", *SERIES_KEYS]
    offset_seconds = (F.col("time_ms") - F.col("window_ms")) / SECOND_MS
    deviation = F.col("swing")
    max_amplitude = F.array_max("amplitudes")

    def compute_amplitude(frequency_hz: float) -> Column:
        angle = offset_seconds * (2 * math.pi * frequency_hz)
        return (
            F.hypot(F.sum(deviation * F.cos(angle)), F.sum(deviation * F.sin(angle)))
            * 2
            / F.count("*")
        )

    peak_frequencies = F.zip_with(
        "amplitudes",
        F.lit(list(frequencies_hz)),
        lambda a, f: F.when(a >= max_amplitude - 1e-9, f),
    )
    has_peak = max_amplitude >= 1e-6
    mean_magnitude = F.avg("magnitude").over(Window.partitionBy(window_keys))
    return (
        samples.withColumn("window_ms", floor_to("time_ms", length_ms))
        .withColumn("swing", F.col("magnitude") - mean_magnitude)
        .groupBy(window_keys)
        .agg(
            F.count("*").alias("n_samples"),
            F.array(*map(compute_amplitude, frequencies_hz)).alias("amplitudes"),
        )
        .filter(F.col("n_samples") >= min_samples)
        .select(
            *SERIES_KEYS,
            "window_ms",
            "n_samples",
            F.when(has_peak, F.array_min(peak_frequencies)).alias("frequency_hz"),
            F.when(has_peak, max_amplitude).otherwise(0.0).alias("amplitude"),
        )
    )


def separate_gravity(samples: DataFrame) -> DataFrame:
    """Compute a low-pass gravity estimate and the residual motion magnitude for each sample.

    The filter g = a * previous + (1 - a) * sample is linear. Within a slice, g is therefore a
    decayed running sum of the slice's samples plus its initial estimate times the decay factor
    `kept`. Initial estimates come from the last rows of the preceding slices.
    """
    partials = _filter_within_slices(samples)
    gravity = {f"gravity_{a}": F.expr(f"own_{a} + kept * entering_{a}") for a in AXES}
    motion = euclidean_length(
        *(F.col(axis) - F.col(f"gravity_{axis}") for axis in AXES)
    )
    estimates = partials.join(
        _compute_initial_estimates(partials), [SLICE, *SERIES_KEYS]
    ).withColumns(gravity)
    return estimates.select(*SERIES_KEYS, "time_ms", *gravity, motion.alias("motion"))


def _filter_within_slices(samples: DataFrame) -> DataFrame:
    """Add the decay factor `kept` and `own_<axis>`, the slice's contribution to the estimate.

    `growth` is the reciprocal of the product of the coefficients a since the last restart. Scaling
    samples up by it and the sum back down turns the recurrence into a running sum. It stays below 1e34.
    """
    time = F.col("time_ms")
    dt = F.col("dt")
    growth = F.col("growth")
    is_continuous = F.coalesce(dt < GRAVITY_RESTART_MS, F.lit(False))
    weight = F.when(is_continuous, dt / (dt + GRAVITY_TIME_CONSTANT_MS)).otherwise(1.0)
    log_growth = F.when(
        is_continuous, F.log1p(dt / GRAVITY_TIME_CONSTANT_MS)
    ).otherwise(0.0)
    since_restart = cumulative_frame(_slice_window("restarts"))
    contributions = {
        f"own_{a}": F.sum(F.col(a) * weight * growth).over(since_restart) / growth
        for a in AXES
    }
    return (
        with_overlapping_slices(samples, "time_ms", before=GRAVITY_RESTART_MS)
        .withColumn("dt", time - F.lag(time).over(_slice_window()))
        .filter(is_original(time))
        .withColumn(
            "restarts",
            F.count_if(~is_continuous).over(cumulative_frame(_slice_window())),
        )
        .withColumn("growth", F.exp(F.sum(log_growth).over(since_restart)))
        .withColumns(
            {
                **contributions,
                "kept": F.when(F.col("restarts") == 0, 1 / growth).otherwise(0.0),
            }
        )
    )


def _compute_initial_estimates(partials: DataFrame) -> DataFrame:
    """Compute `entering_<axis>`, the estimate at the last sample before each slice."""
    state_cols = ["kept", *(f"own_{axis}" for axis in AXES)]
    lookback_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(SLICE)
        .rowsBetween(-_GRAVITY_MEMORY_SLICES, -1)
    )

    def fold_states(axis: str) -> Column:
        return F.aggregate(
            "ends",
            F.lit(0.0),
            lambda acc, state: acc * state.kept + state[f"own_{axis}"],
        )

    return (
        partials.groupBy(SLICE, *SERIES_KEYS)
        .agg(*(F.max_by(name, "time_ms").alias(name) for name in state_cols))
        .withColumn("ends", F.collect_list(F.struct(state_cols)).over(lookback_window))
        .select(
            SLICE,
            *SERIES_KEYS,
            *(fold_states(axis).alias(f"entering_{axis}") for axis in AXES),
        )
    )


def segment_by_movement(samples: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Group consecutive seconds into moving (mean magnitude >= `threshold`) or stationary runs."""
    per_second = samples.groupBy(
        *SERIES_KEYS, floor_to("time_ms", SECOND_MS).alias("second_ms")
    ).agg(
        (F.avg("magnitude") >= threshold).alias("moving"),
        F.count("*").alias("n_samples"),
    )
    return collapse_runs(
        per_second, SERIES_KEYS, "second_ms", ["moving"], ["n_samples"], SECOND_MS
    ).select(
        *SERIES_KEYS,
        F.col("run_start").alias("start_ms"),
        F.try_add("run_end", F.lit(SECOND_MS)).alias("end_ms"),
        "moving",
        "n_samples",
    )


def find_constant_runs(samples: DataFrame, min_samples: int = 8) -> DataFrame:
    """Find runs of at least `min_samples` consecutive samples with the same vector, per sensor."""
    keys = ["sensor", *SERIES_KEYS]
    return collapse_runs(samples, keys, "time_ms", AXES, min_rows=min_samples).select(
        *keys,
        F.col("run_start").alias("start_ms"),
        F.col("run_end").alias("end_ms"),
        F.col("run_rows").alias("n_samples"),
    )


def compute_light_exposure(
    light_samples: DataFrame, max_hold_ms: int = 5_000
) -> DataFrame:
    """Compute time-weighted exposure per recording from `get_light_samples`, using sample-and-hold."""
    hold_ms = F.col("held_ms")
    lux = F.col("before.lux").cast("double")
    gap = time_between("before.time_ms", "time_ms")
    prev_sample_agg = {"before": (F.max, F.struct("time_ms", "lux"))}
    return (
        with_preceding_aggregates(
            light_samples, SERIES_KEYS, ["time_ms"], prev_sample_agg, [5 * MINUTE_MS]
        )
        .withColumn("held_ms", F.least(F.zeroifnull(gap), F.lit(max_hold_ms)))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_samples"),
            F.sum(hold_ms).alias("covered_ms"),
            F.sum(F.when(lux < DARK_BELOW_LUX, hold_ms).otherwise(0)).alias("dark_ms"),
            F.sum(F.when(lux >= BRIGHT_FROM_LUX, hold_ms).otherwise(0)).alias(
                "bright_ms"
            ),
            F.try_divide(F.sum(lux * hold_ms), F.sum(hold_ms)).alias("mean_lux"),
        )
    )


def _preceding_grid_times(step_ms: int, time: Column, lookback_ms: Column) -> Column:
    """Return the multiples of `step_ms` in (`time` - `lookback_ms`, `time`], or null if none exist."""
    latest = floor_to(time, step_ms)
    remaining_ms = lookback_ms - 1 - F.pmod(time, F.lit(step_ms))
    earliest = F.try_subtract(latest, floor_to(remaining_ms, step_ms))
    return F.when(remaining_ms >= 0, F.sequence(earliest, latest, F.lit(step_ms)))


def _slice_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(SLICE, *keys, *SERIES_KEYS).orderBy("time_ms")
