"""Validate and deduplicate readings to one sample per series and millisecond of device time.

Among readings with the same timestamp, the lowest seq is kept. Partial aggregation removes resent
readings before the shuffle. After deduplication, a span of n ms contains at most n samples per
series, which bounds the size of every window over samples.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.vectors import AXES, euclidean_length, is_finite
from sensorloom.operators.feeds import filter_keyed_records
from sensorloom.schemas import SERIES_KEYS


def with_axes(readings: DataFrame) -> DataFrame:
    """Filter to keyed records with exactly three finite values and add them as x, y and z."""
    x, y, z = (F.get("vals", index) for index in range(len(AXES)))
    return (
        filter_keyed_records(readings)
        .filter(
            (F.array_size("vals") == len(AXES))
            & is_finite(x)
            & is_finite(y)
            & is_finite(z)
        )
        .withColumns(dict(zip(AXES, (x, y, z))))
    )


def deduplicate_samples(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return the lowest seq and its `value_cols` for each sensor, series and time_ms."""
    return df.groupBy("sensor", *SERIES_KEYS, "time_ms").agg(
        F.min("seq").alias("seq"),
        *(F.min_by(name, "seq").alias(name) for name in value_cols)
    )


def with_magnitude(vectors: DataFrame) -> DataFrame:
    """Add `magnitude`, the Euclidean length of x, y and z."""
    return vectors.withColumn("magnitude", euclidean_length(*map(F.col, AXES)))


def motion_samples(readings: DataFrame) -> DataFrame:
    """Return deduplicated motion sensor samples with x, y, z and their magnitude."""
    return with_magnitude(deduplicate_samples(with_axes(readings), AXES))


def get_light_samples(readings: DataFrame) -> DataFrame:
    """Return deduplicated light sensor samples with a finite, non-negative `lux` value."""
    lux = F.get("vals", 0)
    is_valid = (F.array_size("vals") == 1) & is_finite(lux) & (lux >= 0)
    return deduplicate_samples(
        filter_keyed_records(readings).filter(is_valid).withColumn("lux", lux), ["lux"]
    )
