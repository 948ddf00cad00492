"""Helpers for applying vectorised Arrow UDFs to text columns and splitting text into words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.arrays import lengths_to_offsets, chunk_slices, concat_ranges
from sensorloom.llm.memory import memory_returned

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_SYMBOLS_TO_SPACES = bytes(
    c if c > 127 or chr(c).isalnum() else ord(" ") for c in range(256)
)


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *extra_cols: Column
) -> Column:
    """Apply `func(texts, *extra_cols)` as an Arrow UDF, calling it once per chunk of rows."""

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        with memory_returned():
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                results = [
                    func(*(c[row_slice] for c in columns))
                    for row_slice in _chunk_rows(columns[0])
                ]
                yield pa.concat_arrays(results)

    _limit_batch_bytes(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(evaluate, return_type).asNondeterministic()(
        sanitize_text(), *extra_cols
    )


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` in chunks of about `CHUNK_BYTES`. Expects a text column from `sanitize_text`."""

    def map_chunks(batches: Batches) -> Batches:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in _chunk_rows(batch["text"])
        )
        with memory_returned():
            yield from func(chunks)

    _limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(map_chunks, schema)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-alphanumeric characters with spaces."""
    lower = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " "
    )
    validity, offsets, data = lower.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(_SYMBOLS_TO_SPACES))
    return pa.Array.from_buffers(lower.type, len(lower), [validity, offsets, data])


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed only once.

    Text i consists of `vocabulary[c]` for each c in `codes[offsets[i]:offsets[i + 1]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        empty_code = pc.index(encoded.dictionary, "").as_py()
        return cls(encoded.dictionary, codes, offsets).without(
            np.flatnonzero(codes == empty_code)
        )

    def without(self, positions: np.ndarray) -> "Words":
        """Return a copy without the words at `positions`, which must be in ascending order."""
        offsets = self.offsets - np.searchsorted(positions, self.offsets)
        return Words(self.vocabulary, np.delete(self.codes, positions), offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        """Return the hash of the word at each position."""
        return self.vocabulary_hashes()[self.codes]


def ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and per-text offsets. A text with 1 to n - 1 words yields one n-gram."""
    lengths = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], n - 1), 0)
    ngram_hashes = padded[: len(padded) - n + 1].copy()
    for shift in range(1, n):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes += padded[shift : shift + len(ngram_hashes)]
    counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
    starts = offsets[:-1] + np.arange(len(lengths)) * (n - 1)
    return ngram_hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts)


def _chunk_rows(texts: pa.Array) -> Iterator[slice]:
    return chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to about `CHUNK_BYTES`, unless the session already sets a limit.

    Spark's default 64 MB batches are buffered in both the JVM and the Python worker for every task,
    with no speedup for this workload.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)
