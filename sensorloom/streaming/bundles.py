"""Map-side grouping of duplicates before the shuffle of a stream-stream join.

Spark partially aggregates rows before the shuffle for an aggregation, but not for a join, and an
aggregation upstream of the join would delay rows until the watermark passes. Without this step, a
flood of duplicates would be shuffled row by row to the task that holds their state.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_within_batches(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Group each Arrow batch by `key_cols`, collecting `value_col` into an array.

    Duplicates across Arrow batches remain. Set a watermark after this step, not before it.
    """

    def group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            grouped = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("row", "list")]
            )
            groups = grouped["row_list"].combine_chunks()
            value_lists = pa.ListArray.from_arrays(
                groups.offsets, batch[value_col].take(groups.values)
            )
            first_indices = groups.values.take(groups.offsets[:-1])
            yield batch.select(key_cols).take(first_indices).append_column(
                value_col, value_lists
            )

    return df.mapInArrow(
        group_batches, df.select(*key_cols, F.array(value_col).alias(value_col)).schema
    )
