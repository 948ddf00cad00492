"""Model storage, versioned like a `SnapshotTable`: the highest v<N> subdirectory is current."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from sensorloom.sources.datasets import Dataset
from sensorloom.sources.tables import get_max_dir_number


def save_model(spark: SparkSession, model: PipelineModel, model_dir: Dataset) -> None:
    """Publish `model` as the next version."""
    version = (get_max_dir_number(spark, model_dir, "v") or 0) + 1
    with (model_dir / f"v{version}").drafted(spark) as staging_dir:
        model.save(staging_dir.location)


def load_model(spark: SparkSession, model_dir: Dataset) -> PipelineModel | None:
    """Load the latest model version, or return None if no model has been saved."""
    version = get_max_dir_number(spark, model_dir, "v")
    return (
        None
        if version is None
        else PipelineModel.load((model_dir / f"v{version}").location)
    )
