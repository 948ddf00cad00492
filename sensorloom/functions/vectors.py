"""Validation predicates and vector math for sensor reading values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("x", "y", "z")


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity). Nulls propagate."""
    return F.abs(value) < float("inf")


def has_null(values: Column) -> Column:
    """Return whether an array contains a null element."""
    return F.exists(values, lambda value: value.isNull())


def has_non_finite(values: Column) -> Column:
    """Return whether a float array contains a null, NaN or infinity. False for a null array.

    `array_contains` returns null when there is no match and the array has a null element. Unlike a
    higher-order function, it supports codegen.
    """
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(values, F.lit(float(literal)).cast("float"))
        for literal in ("nan", "inf", "-inf")
    )
    return F.coalesce(has_nan | has_pos_inf | has_neg_inf, values.isNotNull())


def map_values(values: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to each element of an array of any length.

    Spark interprets `transform` lambdas. Unrolling the common three-axis case enables codegen,
    which roughly halves the run time.
    """
    unrolled = F.array(*(func(F.get(values, index)) for index in range(len(AXES))))
    return F.when(F.array_size(values) == len(AXES), unrolled).otherwise(
        F.transform(values, func)
    )


def expected_length(sensor: Column) -> Column:
    """Return the expected number of values per reading: one for light (lux), otherwise three."""
    return F.when(sensor == "light", 1).otherwise(len(AXES))


def euclidean_length(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a vector in double precision."""
    x, y, z = (axis.cast("double") for axis in (x, y, z))
    return F.sqrt(x * x + y * y + z * z)
