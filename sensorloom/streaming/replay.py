"""Replay historical data through streaming flows for backfills and testing."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.feeds import consolidate
from sensorloom.schemas import FEED, SENSORS
from sensorloom.session import UNSORTED_WRITE_SETTINGS, settings_applied
from sensorloom.sources import files
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.inputs import read_input
from sensorloom.streaming.flows import Flow, catch_up

MIN_DELIVERIES = 3
ROWS_PER_BATCH = 100_000_000


class Replay:
    """Publishes stored feeds unchanged to an inbox directory, batched by ranges of `clock`.

    All feeds share a schema and advance together, and each batch becomes one micro-batch. A replay
    recreated on the same `folder` resumes where the previous one stopped. Batches are split at
    `boundaries` if given, and otherwise have roughly equal row counts.
    """

    def __init__(
        self,
        feeds: Mapping[str, DataFrame],
        clock: Column,
        folder: Dataset,
        boundaries: Sequence[int] = (),
    ):
        first_df = next(iter(feeds.values()))
        self._spark = first_df.sparkSession
        self._schema = first_df.schema
        self._names = list(feeds)
        self._pending = folder / "pending"
        self._inbox = folder / "inbox"
        self._checkpoints = folder / "checkpoints"
        if not files.exists(self._spark, self._pending.location):
            tagged = (df.withColumn("feed", F.lit(name)) for name, df in feeds.items())
            batched = _with_batch_number(
                reduce(DataFrame.unionByName, tagged), clock, boundaries
            )
            with settings_applied(self._spark, UNSORTED_WRITE_SETTINGS):
                self._pending.create(batched, ["delivery", "feed"])

    def inbox(self, feed: str) -> Dataset:
        """Return the dataset that holds a feed's published rows."""
        return self._inbox / f"*/feed={feed}"

    def stream(self, feed: str) -> DataFrame:
        """Read one feed as a streaming DataFrame."""
        return self.inbox(feed).read_stream(self._spark, self._schema)

    def readings(self, *sensors: str) -> DataFrame:
        """Union the given sensor feeds (all by default) into one `READINGS` stream."""
        return consolidate(
            {sensor: self.stream(sensor) for sensor in sensors or self._names}
        )

    def deliveries(self, before: float = math.inf) -> Iterator[None]:
        """Publish pending batches in order, yielding after each so that flows can process it.

        Batches are numbered from 0, and `before` is an exclusive upper bound. If none are pending,
        yield once, since the last published batch may not have been processed yet.
        """
        names = files.list_dir(self._spark, self._pending.location)
        batch_numbers = sorted(
            int(n.partition("=")[2]) for n in names if n.startswith("delivery=")
        )
        batch_numbers = [number for number in batch_numbers if number < before]
        for number in batch_numbers:
            batch_dir = self._pending / f"delivery={number}"
            files.publish(
                self._spark, batch_dir.location, (self._inbox / str(number)).location
            )
            yield
        if not batch_numbers:
            yield

    def run(
        self, main: Flow, upstream: Flow | None = None, **other_flows: Flow
    ) -> DataFrame:
        """Resume the flows for each batch and return the full output of `main`.

        If given, `upstream` runs first because the other flows read its output.
        """
        for _ in self.deliveries():
            if upstream:
                catch_up({"upstream": upstream}, self._checkpoints)
            catch_up({"main": main, **other_flows}, self._checkpoints)
        return main.read(self._spark)


def replay_feeds(
    spark: SparkSession,
    data_dir: str,
    out: Dataset,
    sensors: Sequence[str] = SENSORS,
    with_values: bool = True,
) -> Replay:
    """Create a replay of the sensor feeds in `data_dir`, in arrival order, stored in out/replay.

    The vals column dominates a feed's size. Pass `with_values=False` to leave it null for flows
    that do not read it.
    """
    vals = F.col("vals") if with_values else F.lit(None).cast(FEED["vals"].dataType)
    feeds = {
        name: read_input(spark, data_dir, name).withColumn("vals", vals)
        for name in sensors
    }
    return Replay(feeds, F.col("arrival_ms"), out / "replay")


def replay_messages(spark: SparkSession, data_dir: str, out: Dataset) -> Replay:
    """Create a replay of the broker dump in `data_dir` as feed 'messages', stored in out/replay."""
    dump = read_input(spark, data_dir, "sensor_messages")
    return Replay({"messages": dump}, F.unix_millis("arrived_at"), out / "replay")


def _with_batch_number(
    df: DataFrame, clock: Column, boundaries: Sequence[float]
) -> DataFrame:
    timed = df.withColumn("_clock", clock.cast("double"))
    if not boundaries:
        n = max(MIN_DELIVERIES, math.ceil(df.count() / ROWS_PER_BATCH))
        boundaries = timed.approxQuantile(
            "_clock", [i / n for i in range(1, n)], 0.1 / n
        ) or [0.0]
    splits = [-math.inf, *sorted(set(boundaries)), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="_clock", outputCol="delivery"
    ).transform(timed)
    return bucketed.select(*df.columns, F.col("delivery").cast("int"))
