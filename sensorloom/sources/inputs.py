"""Readers for a data directory that stores each input table as <name>.parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom import schemas
from sensorloom.operators.feeds import conform_legacy, consolidate
from sensorloom.operators.messages import to_readings
from sensorloom.sources import files
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.registry import Registry
from sensorloom.sources.tables import SnapshotTable

READINGS_TABLES = ("all_sensors", "deduplicated_readings", "conformed_readings")


def get_input_dataset(data_dir: str, name: str) -> Dataset:
    """Return the dataset for the input table `name`, which may be a file or a directory."""
    return Dataset(data_dir) / f"{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return get_input_dataset(data_dir, name).read(spark, schemas.INPUT_SCHEMAS[name])


def validate_feed(spark: SparkSession, feed: Dataset) -> None:
    """Check that a feed exists and matches its schema. Files from older apps may lack session_id."""
    feed.check(spark, schemas.FEED, optional=["session_id"])


def read_readings(
    spark: SparkSession, data_dir: str, sensors: Sequence[str] = schemas.SENSORS
) -> DataFrame:
    """Load the readings of `sensors` into one DataFrame with the `READINGS` schema.

    Reads the feeds by default. If the directory has none, falls back to another job's output:
    one of the `READINGS_TABLES`, or a decoded broker dump in the messages table.
    """
    entries = files.list_dir(spark, data_dir)
    root = Dataset(data_dir)
    available_tables = [
        name for name in (*READINGS_TABLES, "messages") if name in entries
    ]
    if not available_tables or any(
        f"{sensor}.parquet" in entries for sensor in schemas.SENSORS
    ):
        return consolidate(
            {sensor: read_input(spark, data_dir, sensor) for sensor in sensors}
        )

    if available_tables[0] == "messages":
        decoded_df = SnapshotTable(root / "messages", schemas.INGESTED).read(spark)
        return to_readings(
            decoded_df.filter("outcome = 'typed'").filter(F.col("feed").isin(*sensors))
        )
    table = SnapshotTable(root / available_tables[0], schemas.READINGS)
    is_streaming_output = table.version(spark) is None
    readings_df = (
        table.dataset.read(spark, table.schema)
        if is_streaming_output
        else table.read(spark)
    )
    return readings_df.filter(F.col("sensor").isin(*sensors))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy_readings table and conform it to the `READINGS` schema."""
    return conform_legacy(
        get_input_dataset(data_dir, "legacy_readings").read(spark, schemas.READINGS)
    )


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the schema registry from the schema_versions table."""
    return Registry.read(spark, get_input_dataset(data_dir, "schema_versions"))
