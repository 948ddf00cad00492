"""Streaming activity recognition that accepts arbitrarily late samples.

Windows are never finalized, so samples are stored in a table with one row per window, clustered by
device time. The stream itself is stateless. Each micro-batch looks up and reclassifies only the
windows it affects.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorloom.functions.times import MINUTE_MS, floor_div, floor_to
from sensorloom.functions.vectors import AXES
from sensorloom.operators.activity import (
    WINDOW_KEY,
    WINDOW_MS,
    activity_windows,
    predict,
)
from sensorloom.operators.samples import deduplicate_samples, with_axes, with_magnitude
from sensorloom.schemas import ACTIVITIES, SERIES_KEYS
from sensorloom.session import cached
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.tables import KeyedTable

_SERIES_KEY_COLUMNS = ("sensor", *SERIES_KEYS)
_SAMPLE_COLUMNS = ("time_ms", "seq", *AXES)
_WINDOWS_SCHEMA = """sensor string, user_id string, session_id string, window_ms long,
    samples array<struct<time_ms: long, seq: long, x: float, y: float, z: float>>"""


class LiveActivities:
    """A micro-batch handler that classifies readings into the `activities` table in `out_dir`."""

    def __init__(self, out_dir: Dataset, state_dir: Dataset, model: PipelineModel):
        self.activities = KeyedTable(out_dir, ACTIVITIES, WINDOW_KEY)
        self._model = model
        schema = StructType.fromDDL(_WINDOWS_SCHEMA)
        time_bucket = floor_div("window_ms", 10 * MINUTE_MS)
        self._windows = KeyedTable(
            state_dir, schema, ["window_ms", *_SERIES_KEY_COLUMNS], locality=time_bucket
        )

    def __call__(self, readings: DataFrame, batch_id: int) -> None:
        window = floor_to("time_ms", WINDOW_MS).alias("window_ms")
        new_samples = with_axes(readings).select(*_SERIES_KEY_COLUMNS, *_SAMPLE_COLUMNS)
        affected_keys = new_samples.select(*_SERIES_KEY_COLUMNS, window).distinct()
        stored_windows = self._windows.lookup(affected_keys, batch_id).join(
            affected_keys, affected_keys.columns, "left_semi"
        )
        merged_df = deduplicate_samples(
            new_samples.union(
                stored_windows.select(*_SERIES_KEY_COLUMNS, F.inline("samples"))
            ),
            AXES,
        )
        with cached(merged_df) as samples:
            # The array is bounded: a window has at most one sample per millisecond.
            sample_array = F.collect_list(F.struct(*_SAMPLE_COLUMNS)).alias("samples")
            self._windows.upsert(
                samples.groupBy(*_SERIES_KEY_COLUMNS, window).agg(sample_array),
                batch_id,
            )
            predictions = predict(
                self._model, activity_windows(with_magnitude(samples))
            )
            self.activities.upsert(
                predictions.withColumnRenamed("predicted", "activity"), batch_id
            )
