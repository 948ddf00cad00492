"""Format and downsample readings for display, and report the data lost to clamping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.formats import format_reading, format_unclamped
from sensorloom.functions.times import floor_to, utc_day
from sensorloom.functions.vectors import AXES, is_finite, map_values
from sensorloom.schemas import ROUNDED, SERIES_KEYS

# `format_reading` clamps magnitudes above this limit.
CLAMP_LIMIT = 21.474837


def round_readings(readings: DataFrame) -> DataFrame:
    """Convert batch or streaming readings to the `ROUNDED` schema, with fixed-width strings."""
    formatted = map_values(F.col("vals"), format_reading)
    return readings.withColumn("formatted", formatted).select(ROUNDED.names)


def with_unclamped_text(readings: DataFrame) -> DataFrame:
    """Add `formatted`, with every finite value formatted without clamping."""
    return readings.withColumn("formatted", F.transform("vals", format_unclamped))


def summarise_clamp_losses(readings: DataFrame) -> DataFrame:
    """Count the values that fixed-width formatting clamps or zeroes, per sensor and UTC day."""
    value = F.col("value")
    # NaN sorts above every number, so a row's min and max detect both NaN and out-of-range values.
    is_lossy = (F.array_max("vals") > CLAMP_LIMIT) | (
        F.array_min("vals") < -CLAMP_LIMIT
    )
    return (
        readings.withColumns({"day": utc_day("arrival_ms"), "is_hit": is_lossy})
        .select(
            "sensor",
            "day",
            "is_hit",
            F.posexplode_outer("vals").alias("position", "value"),
        )
        .groupBy("sensor", "day")
        .agg(
            F.count(value).alias("n_values"),
            F.count_if(F.isnan(value)).alias("n_nan"),
            F.count_if((F.abs(value) > CLAMP_LIMIT) & ~F.isnan(value)).alias(
                "n_clamped"
            ),
            F.count_if(F.col("is_hit") & (F.col("position") == 0)).alias("n_rows_hit"),
            F.max(F.when(is_finite(value), F.abs(value))).alias("max_abs"),
        )
    )


def downsample(samples: DataFrame, bucket_ms: int = 5_000) -> DataFrame:
    """Return the first, last, min and max value of each axis per series and time bucket.

    These four points let a line chart render a bucket without losing peaks (M4 aggregation).
    """
    timestamp = F.col("time_ms")

    def aggregate_axis(axis_index: int, axis: str) -> Column:
        min_point = F.min(F.struct(axis, timestamp))
        max_point = F.min(F.struct(-F.col(axis), timestamp, axis))
        return F.struct(
            F.lit(axis_index).alias("axis"),
            F.count("*").alias("n_samples"),
            F.min_by(axis, timestamp).alias("first_val"),
            F.max_by(axis, timestamp).alias("last_val"),
            min_point[axis].alias("min_val"),
            min_point.time_ms.alias("min_ms"),
            max_point[axis].alias("max_val"),
            max_point.time_ms.alias("max_ms"),
        )

    return (
        samples.groupBy(floor_to(timestamp, bucket_ms).alias("bucket_ms"), *SERIES_KEYS)
        .agg(
            F.array(
                *(aggregate_axis(*indexed_axis) for indexed_axis in enumerate(AXES))
            ).alias("axes")
        )
        .select(*SERIES_KEYS, "bucket_ms", F.inline("axes"))
    )
