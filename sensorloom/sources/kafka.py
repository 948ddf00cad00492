"""Kafka sources and sinks. A topic is a `Dataset` with format 'kafka' and its name as location.

Requires Spark's Kafka connector (spark-sql-kafka-0-10) on the classpath.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.sources.datasets import Dataset

FORMAT = "kafka"


def is_topic(dataset: Dataset) -> bool:
    """Return whether `dataset` is a Kafka topic rather than a file dataset."""
    return dataset.format == FORMAT


def subscribe(spark: SparkSession, topic: Dataset) -> DataFrame:
    """Stream a topic with the connector's schema, by default from the earliest offsets."""
    options = {
        "startingOffsets": "earliest",
        **topic.options,
        "subscribe": topic.location,
    }
    return spark.readStream.format(FORMAT).options(**options).load()


def produce(df: DataFrame, topic: Dataset) -> None:
    """Write the key and value columns to `topic` with at-least-once delivery."""
    df.write.format(FORMAT).options(**topic.options, topic=topic.location).save()


def read_messages(spark: SparkSession, topic: Dataset, name: str) -> DataFrame:
    """Stream a topic with the `MESSAGES` schema, using `name` as its logical topic name."""
    return subscribe(spark, topic).select(
        F.col("offset").alias("log_offset"),
        F.lit(name).alias("topic"),
        F.col("partition").cast("long").alias("shard"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class TopicSink:
    """A sink that appends micro-batches to a Kafka topic with at-least-once delivery.

    `encode` adds the msg_key and msg_value columns. Consumers treat a key's last message as
    current, and ordering is only guaranteed per producer. Within a batch, a single task therefore
    sends all messages for a key, sorted by `order`, to that key's topic partition.
    Messages with a null key need no ordering and are distributed across all tasks.
    """

    topic: Dataset
    encode: Callable[[DataFrame], DataFrame]
    order: Sequence[str]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the topic. A batch replayed after a failure is sent again."""
        salt = F.when(F.col("msg_key").isNull(), F.xxhash64(*self.order))
        partitioned_df = self.encode(df).repartition("msg_key", salt)
        sorted_df = partitioned_df.sortWithinPartitions(*self.order)
        produce(
            sorted_df.selectExpr("msg_key AS key", "msg_value AS value"), self.topic
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read the topic's messages with the connector's schema."""
        reader = spark.read.format(FORMAT).options(**self.topic.options)
        return reader.load(subscribe=self.topic.location)
