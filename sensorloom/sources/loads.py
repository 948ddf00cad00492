"""Incremental loads that merge whole days of readings into a snapshot table."""

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import DAY_MS, floor_div, utc_day
from sensorloom.sources.tables import SnapshotTable, get_job_dataset

_EPOCH = date(1970, 1, 1)
_MAX_REVISIONS = 1_000_000
_INCOMPLETE_LOAD = -1


def load_by_day(
    table: SnapshotTable,
    initial_df: DataFrame,
    readings: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    days_per_load: int,
    last_day: date | None = None,
) -> DataFrame:
    """Update `table` with `merge(stored_df, load_df)`, oldest days first, and return its rows.

    UTC arrival days up to `last_day` are treated as complete, and later days are excluded. Without
    `last_day`, the latest day in `readings` may be incomplete: it is merged provisionally, and the
    next run merges the whole day again into the last complete version. A complete day is loaded
    once and never reread.

    A new table is initialized from `initial_df`. A version number is the last complete day as
    yyyymmdd, followed by six digits counting the provisional merges since. Data and progress are
    therefore committed atomically, and a rerun or interrupted run resumes after that day.
    """
    spark = readings.sparkSession
    arrival = F.col("arrival_ms")
    if table.version(spark) is None:
        table.replace(initial_df, version=0)
    loaded_through = table.version(spark) // _MAX_REVISIONS
    if loaded_through:
        readings = readings.filter(
            arrival >= _day_end_ms(date.fromisoformat(f"{loaded_through:08d}"))
        )
    if last_day is not None:
        readings = readings.filter(arrival < _day_end_ms(last_day))

    for day, load_df in _split_into_loads(
        readings, days_per_load, all_finished=last_day is not None
    ):
        merged_df = merge(
            table.read_version(spark, loaded_through * _MAX_REVISIONS), load_df
        )
        if day is None:
            table.replace(merged_df)
        else:
            loaded_through = day.year * 10_000 + day.month * 100 + day.day
            table.replace(merged_df, version=loaded_through * _MAX_REVISIONS)
    return table.read(spark)


def _split_into_loads(
    readings: DataFrame, days_per_load: int, all_finished: bool
) -> Iterator[tuple[date | None, DataFrame]]:
    """Yield each load's last day and rows, oldest first. The day is None if it is incomplete.

    A backlog is first written to a temporary dataset partitioned by load. Filtering instead would
    scan the whole backlog for every load, unless the input files happen to be in arrival order.
    """
    days = sorted(
        day for (day,) in readings.select(utc_day("arrival_ms")).distinct().collect()
    )
    complete_days = days if all_finished else days[:-1]
    last_day_by_load = {
        (day - days[0]).days // days_per_load: day for day in complete_days
    }
    if complete_days != days:
        last_day_by_load[_INCOMPLETE_LOAD] = None
    if len(last_day_by_load) <= 1:
        yield from ((day, readings) for day in last_day_by_load.values())
        return

    spark = readings.sparkSession
    arrival = F.col("arrival_ms")
    load_id = floor_div(
        arrival - (_day_end_ms(days[0]) - DAY_MS), days_per_load * DAY_MS
    )
    load_col = F.when(arrival < _day_end_ms(complete_days[-1]), load_id).otherwise(
        _INCOMPLETE_LOAD
    )
    backlog = get_job_dataset(spark) / "backlog"
    backlog.create(readings.withColumn("load", load_col), ["load"])
    for load_id, day in last_day_by_load.items():
        yield day, (backlog / f"load={load_id}").read(spark, readings.schema)


def _day_end_ms(day: date) -> int:
    return ((day - _EPOCH).days + 1) * DAY_MS
