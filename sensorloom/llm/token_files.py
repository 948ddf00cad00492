"""Store token ids in seekable Zstandard bundles for random access by document.

A decompressed bundle is a flat array of little-endian unsigned token ids: two bytes each if the
vocabulary fits, otherwise four. The index also stores each document's doc_id, width (bytes per id)
and start (the total token count of all preceding documents).
"""

from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.llm.pretokens import PieceEncoder
from sensorloom.llm.scratch import share, materialize
from sensorloom.llm.seekable import (
    ADDRESS_SCHEMA,
    Archive,
    ArchiveLayout,
    write_bundles,
)
from sensorloom.llm.texts import Batches, map_texts, sanitize_text

TOKEN_LAYOUT = ArchiveLayout(frame_bytes=64 << 10, level=1)


def write_tokens(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    eos_token_id: int,
    sort: bool = True,
    layout: ArchiveLayout = TOKEN_LAYOUT,
) -> None:
    """Tokenize each text, append `eos_token_id` and write the ids in ascending doc_id order.

    With `sort=False` there is no shuffle and the input order is preserved, e.g. that of a shuffled
    data mix. Rows read directly from a table keep the order in which they were written.

    A null or empty text produces only the EOS token, and a very long text produces an equally large
    frame. Null doc_ids sort first, and rows with duplicate doc_ids are all written, ordered by text.
    Other columns are ignored. Empty input produces an empty archive.
    """
    spark = docs.sparkSession
    archive = Archive.new(spark, location)
    encoder = PieceEncoder(tokenizer_file)
    uri = archive.bundle_uri
    width = encoder.width
    encoder_bc = share(spark, encoder)
    eos_bytes = eos_token_id.to_bytes(width, "little")
    key_field = pa.field("doc_id", pa.int64())

    def write_partition(chunks: Batches) -> Batches:
        encoded = (
            row
            for chunk in chunks
            for row in zip(
                chunk["split"].to_pylist(),
                chunk["doc_id"].to_pylist(),
                encoder_bc.value.encode(chunk["text"]).per_text(),
            )
        )
        # Within a split, order bundles by partition id, then by write order within the task.
        bundle_sequence = count(TaskContext.get().partitionId() << 32)
        for split, rows in groupby(encoded, itemgetter(0)):
            records = ((doc_id, token_ids + eos_bytes) for _, doc_id, token_ids in rows)
            for addresses in write_bundles(
                records, key_field, uri, f".u{8 * width}.zst", layout
            ):
                for name, value in (("split", split), ("place", next(bundle_sequence))):
                    addresses = addresses.append_column(
                        name, pa.repeat(value, len(addresses))
                    )
                yield addresses

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    if sort:
        texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
    texts = texts.withColumn("split", F.lit("")) if sort else _with_file_split(texts)
    schema = f"doc_id long, {ADDRESS_SCHEMA}, split string, place long"
    addresses = materialize(map_texts(texts, write_partition, schema)).rows
    archive.index.create(_with_start_offsets(addresses, width))


def read_tokens(
    spark: SparkSession, location: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read all documents from an archive, or only those whose doc_id is in `doc_ids`.

    Returns doc_id, start, n_tokens and token_ids. token_ids holds little-endian unsigned 32-bit
    integers regardless of the stored width. Reading a corrupt frame fails the job.
    """
    archive = Archive(spark, location)
    addresses = archive.index.read_as_stored(spark)
    if doc_ids is not None:
        addresses = addresses.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return archive.read(addresses, _decode_token_records, schema)


def _with_file_split(df: DataFrame) -> DataFrame:
    """Add each row's input file split as a string key that sorts in the original write order.

    Spark assigns splits to tasks by size, so partition order does not reflect file order. Rows
    produced by a shuffle or join all get the same split key.
    """
    filename = F.input_file_name()
    name_length, block_start = (
        F.lpad(n, 19, "0") for n in (F.length(filename), F.input_file_block_start())
    )
    try:
        return df.withColumn("split", F.concat(name_length, filename, block_start))
    except AnalysisException as error:
        if error.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        return df.withColumn("split", F.lit(""))


def _with_start_offsets(addresses: DataFrame, width: int) -> DataFrame:
    """Add global token offsets. The unpartitioned window processes only one total per bundle."""
    bundle_size = F.sum("length")
    preceding_bytes = (
        F.sum(bundle_size).over(Window.orderBy("split", "place")) - bundle_size
    )
    bundles = materialize(
        addresses.groupBy("split", "place")
        .agg(preceding_bytes.alias("before"))
        .drop("split")
    )
    columns = {
        "start": F.expr(f"(before + position) div {width}"),
        "width": F.lit(width),
    }
    with_offsets = addresses.join(bundles.lookup, "place").withColumns(columns)
    return with_offsets.drop("split", "place", "before")


def _decode_token_records(
    addresses: pa.RecordBatch, records: list[bytes]
) -> pa.RecordBatch:
    token_arrays = [
        np.frombuffer(record, f"<u{addresses['width'][0]}") for record in records
    ]
    return pa.record_batch(
        {
            "doc_id": addresses["doc_id"],
            "start": addresses["start"],
            "n_tokens": [len(token_ids) for token_ids in token_arrays],
            "token_ids": [
                token_ids.astype("<u4").tobytes() for token_ids in token_arrays
            ],
        }
    )
