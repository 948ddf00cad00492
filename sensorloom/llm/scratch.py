"""Materialize intermediate results to survive executor loss, and broadcast them only when small."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorloom.sources.tables import get_job_dataset

Value = TypeVar("Value")

# Assumes a few numeric columns per row, which limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_ROWS_SETTING = "spark.sensorloom.maxBroadcastRows"


@dataclass(frozen=True)
class StoredTable:
    """A DataFrame materialized to shared storage, with its (optionally weighted) row count."""

    rows: DataFrame
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the row count is within the broadcast threshold, which assumes narrow rows."""
        limit = self.rows.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, None)
        return self.size <= int(limit or MAX_BROADCAST_ROWS)

    @property
    def lookup(self) -> DataFrame:
        """The table as the lookup side of a join: broadcast if small, otherwise shuffled.

        Assumes narrow rows. Materialized data carries no partitioning, so adaptive query
        execution can split skewed join keys.
        """
        return F.broadcast(self.rows) if self.is_small else self.rows


def materialize(df: DataFrame, weight: Column | None = None) -> StoredTable:
    """Compute `df` once and write it to Parquet. Each row adds `weight` (default 1) to the size."""
    observation = Observation()
    table = get_job_dataset(df.sparkSession)
    table.append(
        df.observe(
            observation, F.sum(F.lit(1) if weight is None else weight).alias("n")
        )
    )
    return StoredTable(
        table.read(df.sparkSession, df.schema), observation.get["n"] or 0
    )


def share(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a bounded-size model together with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


@contextmanager
def lend(spark: SparkSession, value: Value) -> Iterator[Broadcast[Value]]:
    """Like `share`, but destroy the broadcast on exit. Actions must run inside the `with` block."""
    value_bc = share(spark, value)
    try:
        yield value_bc
    finally:
        value_bc.destroy()


@dataclass(frozen=True)
class _SelfContainedPickle:
    """Wrapper that unpickles as `value`, even on workers without this package installed."""

    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
