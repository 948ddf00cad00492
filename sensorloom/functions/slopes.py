"""Theil-Sen estimator: the median pairwise slope of a short series."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def median_slope(xs: Column, ys: Column) -> Column:
    """Return the lower median slope of integer points with increasing `xs`, or null for one point.

    All pairwise slopes are sorted within a single row, which suits series with one point per day.
    """

    def slopes_to_point(x: Column, index: Column) -> Column:
        y = F.get(ys, index)
        preceding = (F.slice(values, 1, index) for values in (xs, ys))
        return F.zip_with(*preceding, lambda x0, y0: _safe_difference(y0, y) / (x - x0))

    n_points = F.array_size(xs).cast("long")
    median_index = F.shiftright(F.shiftright(n_points * (n_points - 1), 1) - 1, 1).cast(
        "int"
    )
    return F.get(
        F.sort_array(F.flatten(F.transform(xs, slopes_to_point))), median_index
    )


def _safe_difference(start: Column, end: Column) -> Column:
    """Return `end - start` as a double, using exact bigint subtraction unless it overflows."""
    return F.coalesce(
        F.try_subtract(end, start).cast("double"), end.cast("double") - start
    )
