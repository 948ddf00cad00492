"""Streaming window aggregations and joins for the motion sensors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import MINUTE_MS, SECOND_MS, floor_div, floor_to
from sensorloom.operators.feeds import filter_keyed_records
from sensorloom.operators.samples import with_axes, with_magnitude
from sensorloom.schemas import SERIES_KEYS
from sensorloom.streaming.bundles import group_within_batches
from sensorloom.streaming.watermarks import (
    milliseconds,
    window_start_ms,
    with_event_time,
)

CLOCK_TOLERANCE_MS = MINUTE_MS


def motion_windows(
    readings: DataFrame,
    length_ms: int = 10 * SECOND_MS,
    tolerance_ms: int = CLOCK_TOLERANCE_MS,
    disorder_ms: int = 0,
) -> DataFrame:
    """Aggregate vector magnitude per user over tumbling windows of device time. Use update mode.

    Only rows whose device and arrival times agree within `tolerance_ms` are aggregated and advance
    the watermark, so a device clock that runs far ahead cannot make other rows late. Accepted rows
    can be skewed in either direction, so the watermark delay includes twice the tolerance.
    """
    vectors = with_magnitude(with_axes(readings).filter(_is_on_time(tolerance_ms)))
    return (
        with_event_time(
            vectors, "sampled", "time_ms", 2 * tolerance_ms + disorder_ms, length_ms
        )
        .groupBy("user_id", F.window("sampled", milliseconds(length_ms)))
        .agg(
            F.count("*").alias("n_records"),
            F.avg("magnitude").alias("mean_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
        )
        .withColumn("window", window_start_ms(length_ms))
        .withColumnRenamed("window", "window_ms")
    )


def get_out_of_tolerance_readings(
    readings: DataFrame, tolerance_ms: int = CLOCK_TOLERANCE_MS
) -> DataFrame:
    """Return the well-formed readings that `motion_windows` excludes as too late or too early."""
    return (
        with_axes(readings).filter(~_is_on_time(tolerance_ms)).select(readings.columns)
    )


def motion_pairs(
    accelerometer: DataFrame,
    gyroscope: DataFrame,
    max_delta_ms: int = 50,
    max_wait_ms: int = 30 * SECOND_MS,
    disorder_ms: int = 0,
) -> DataFrame:
    """Join records of a series sampled within `max_delta_ms` and arriving within `max_wait_ms`.

    Use append mode. The join key includes a short device-time bucket, which distributes a skewed
    series across all tasks and limits comparisons to nearby rows. Rows in a bucket that arrive in
    the same second are grouped into arrays, so heavy duplication produces few join rows. The
    arrays are expanded into pairs only after a repartition has distributed them across all tasks.
    """
    bucket_ms = 4 * max_delta_ms + 1
    join_keys = [*SERIES_KEYS, "bucket"]

    def build_join_side(readings: DataFrame, name: str, bucket: Column) -> DataFrame:
        record = F.struct("seq", "time_ms", "arrival_ms", "vals").alias(name)
        second = floor_to("arrival_ms", SECOND_MS).alias("second_ms")
        bucketed = filter_keyed_records(readings).select(
            *SERIES_KEYS, bucket.alias("bucket"), second, record
        )
        grouped = group_within_batches(bucketed, [*join_keys, "second_ms"], name)
        watermarked = with_event_time(
            grouped, f"{name}_at", "second_ms", disorder_ms + SECOND_MS
        )
        return watermarked.drop("second_ms")

    bounds = (
        floor_div("time_ms", bucket_ms, offset)
        for offset in (-max_delta_ms, max_delta_ms)
    )
    wait = F.expr(f"INTERVAL {milliseconds(max_wait_ms + SECOND_MS)}")
    accel, gyro = F.col("accel"), F.col("gyro")
    return (
        build_join_side(accelerometer, "accel", floor_div("time_ms", bucket_ms))
        .join(
            build_join_side(gyroscope, "gyro", F.explode(F.sequence(*bounds))),
            join_keys,
        )
        .filter(
            F.col("gyro_at").between(F.col("accel_at") - wait, F.col("accel_at") + wait)
        )
        .withColumn("accel", F.explode(accel))
        .repartition(accel.seq, gyro[0].seq)
        .withColumn("gyro", F.explode(gyro))
        .filter(F.abs(gyro.time_ms - accel.time_ms) <= max_delta_ms)
        .filter(F.abs(gyro.arrival_ms - accel.arrival_ms) <= max_wait_ms)
        .select(
            accel.seq.alias("accel_seq"),
            gyro.seq.alias("gyro_seq"),
            "user_id",
            accel.time_ms.alias("time_ms"),
            (gyro.time_ms - accel.time_ms).alias("delta_ms"),
            accel.vals.alias("accel_vals"),
            gyro.vals.alias("gyro_vals"),
        )
    )


def _is_on_time(tolerance_ms: int) -> Column:
    arrival = F.col("arrival_ms")
    return F.col("time_ms").between(arrival - tolerance_ms, arrival + tolerance_ms)
