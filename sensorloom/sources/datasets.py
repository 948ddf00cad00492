"""Read, write and validate datasets defined by a location and format."""

import logging
import posixpath
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorloom.sources import files

log = logging.getLogger(__name__)

# Hidden sibling directory where a dataset is staged before it is published.
STAGING_DIR = "_drafts"

# Spark ships the Avro file format in its core, but registers the short name only in an add-on.
_PROVIDERS = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}
_SELF_DESCRIBING_FORMATS = ("parquet", "orc", "avro")


class DatasetError(ValueError):
    """Raised when a dataset is missing or does not match its expected schema."""


@dataclass(frozen=True)
class Dataset:
    """Files at `location` in a Spark data source `format`, with its reader and writer options."""

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def provider(self) -> str:
        """The Spark data source provider name for this format."""
        return _PROVIDERS.get(self.format, self.format)

    def __truediv__(self, name: str) -> "Dataset":
        return replace(self, location=f"{self.location.rstrip('/')}/{name}")

    def read(
        self, spark: SparkSession, schema: StructType, subdirs: Sequence[str] = ()
    ) -> DataFrame:
        """Read the dataset with `schema`, optionally restricted to `subdirs`."""
        reader = spark.read.format(self.provider).options(**self.options).schema(schema)
        locations = [(self / subdir).location for subdir in subdirs] or self.location
        return reader.load(locations).select(schema.names)

    def read_as_stored(self, spark: SparkSession) -> DataFrame:
        """Read the dataset with the schema inferred from its files."""
        return (
            spark.read.format(self.provider).options(**self.options).load(self.location)
        )

    def read_stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read existing and new files as a stream. Partition columns go last."""
        reader = (
            spark.readStream.format(self.provider)
            .options(**self.options)
            .schema(schema)
        )
        return reader.load(self.location)

    def create(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Atomically write `df` to a new directory."""
        with self.drafted(df.sparkSession) as staging:
            staging.append(df, partition_by)

    @contextmanager
    def drafted(self, spark: SparkSession) -> Iterator["Dataset"]:
        """Yield a hidden staging dataset, and publish it to this location if the block succeeds."""
        parent = posixpath.dirname(self.location.rstrip("/"))
        staging = replace(
            self, location=posixpath.join(parent, STAGING_DIR, uuid.uuid4().hex)
        )
        yield staging
        files.publish(spark, staging.location, self.location)
        log.info("wrote %s", self.location)

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append `df` to the dataset as new files."""
        writer = df.write.format(self.provider).options(**self.options).mode("append")
        writer.partitionBy(*partition_by).save(self.location)

    def check(
        self, spark: SparkSession, schema: StructType, optional: Collection[str] = ()
    ) -> None:
        """Raise `DatasetError` if the dataset is missing or its columns do not match `schema`."""
        if not files.exists(spark, self.location):
            raise DatasetError(f"{self.location} does not exist")
        if self.format not in _SELF_DESCRIBING_FORMATS:
            return
        try:
            stored_df = self.read_as_stored(spark)
        except AnalysisException as error:
            # Treat a directory with no files yet as an empty dataset.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise
        actual_types = dict(stored_df.dtypes)
        mismatches = [
            f"{column.name} is {actual_types.get(column.name, 'missing')}, expected {expected_type}"
            for column in schema
            if actual_types.get(column.name)
            != (expected_type := column.dataType.simpleString())
            and (column.name in actual_types or column.name not in optional)
        ]
        if mismatches:
            raise DatasetError(
                f"{self.location} does not fit its schema: {'; '.join(mismatches)}"
            )
