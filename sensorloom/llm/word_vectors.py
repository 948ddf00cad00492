"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per text.

Each word has a sparse random index vector derived from its hash. Its word vector is the sum of its
neighbours' index vectors across the corpus. Words keep their case and punctuation, and are hashed
into a fixed number of buckets, each dominated by its most frequent word. The vector's second part
is the index vector of the word's shape, which generalises to out-of-vocabulary words.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.arrays import parent_indices
from sensorloom.llm.texts import Batches, Words, map_texts, utf8_bytes, sanitize_text

N_BUCKETS = 1 << 15
N_DIMENSIONS = 64
N_SHAPE_DIMENSIONS = 24
N_POOLED = N_DIMENSIONS + N_SHAPE_DIMENSIONS + 3

# Each of these hash bytes encodes the sign and dimension of one entry in a word's index vector.
_INDEX_BYTES = (4, 5, 6, 7)
_WORD_BATCH_SIZE = 4_096
# A word's shape is the character classes of its first and last bytes. Class 0 is everything else.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()",
    "!?",
    "#$%&*+-/<=>@[\\]^_`{|}~",
)
_CLASS_OF_BYTE = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        )
        for byte in range(256)
    ]
)
_SHAPE_VECTORS = np.random.default_rng(0).choice(
    [-1, 0, 0, 0, 0, 1], ((len(_CHAR_CLASSES) + 1) ** 2, N_SHAPE_DIMENSIONS)
)
_VECTOR_COLUMNS = [f"d{dimension}" for dimension in range(N_DIMENSIONS)]


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit one mean-centred unit vector per hash bucket on all texts. Unused buckets are zero."""
    schema = ", ".join(f"{name} long" for name in ["slot", *_VECTOR_COLUMNS])
    partial_sums = map_texts(
        docs.select(sanitize_text().alias("text")), _sum_contexts, schema
    )
    sums = (
        partial_sums.groupBy("slot")
        .agg(*(F.sum(c).alias(c) for c in _VECTOR_COLUMNS))
        .toArrow()
    )

    vectors = np.zeros((N_BUCKETS, N_DIMENSIONS), np.float32)
    if len(sums):
        sums = sums.sort_by("slot")
        unit_vectors = _l2_normalise(
            np.column_stack([sums[name].to_numpy() for name in _VECTOR_COLUMNS])
        )
        # Subtract the mean: frequent words co-occur with everything and bias all vectors the same way.
        vectors[sums["slot"].to_numpy()] = _l2_normalise(
            unit_vectors - unit_vectors.mean(axis=0)
        )
    return vectors


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each text's mean word and shape vectors, repetitiveness features and log word count.

    Repetitiveness is measured by the mean word vector's norm and the mean cosine^4 of adjacent words.
    """
    words = Words.split(texts)
    buckets = _slots(words.hashes())
    lengths = np.diff(words.offsets)
    sums = np.zeros((len(texts), N_DIMENSIONS + 1))
    for total, start, length in zip(sums, words.offsets.tolist(), lengths.tolist()):
        for offset in range(start, start + length, _WORD_BATCH_SIZE):
            batch_vectors = vectors.take(
                buckets[offset : min(offset + _WORD_BATCH_SIZE + 1, start + length)], 0
            )
            squared_cosines = (
                np.einsum("ij,ij->i", batch_vectors[1:], batch_vectors[:-1]) ** 2
            )
            total[:-1] += np.einsum("ij->j", batch_vectors[:_WORD_BATCH_SIZE])
            total[-1] += squared_cosines @ squared_cosines

    flat_indices = (
        parent_indices(words.offsets) * len(_SHAPE_VECTORS)
        + _word_shape_ids(words.vocabulary)[words.codes]
    )
    shape_counts = np.bincount(
        flat_indices, minlength=len(texts) * len(_SHAPE_VECTORS)
    ).reshape(len(texts), -1)
    means = (
        np.hstack([sums, shape_counts @ _SHAPE_VECTORS])
        / np.maximum(lengths, 1)[:, None]
    )
    features = [
        means,
        np.linalg.norm(means[:, :N_DIMENSIONS], axis=1),
        np.log1p(lengths),
    ]
    return np.column_stack(features).astype(np.float32)


def _sum_contexts(chunks: Batches) -> Batches:
    sums = np.zeros(N_BUCKETS * N_DIMENSIONS, np.int64)
    for chunk in chunks:
        words = Words.split(chunk["text"])
        hashes = words.hashes()
        text_ids = parent_indices(words.offsets)
        row_offsets = _slots(hashes) * N_DIMENSIONS
        is_same_text = text_ids[1:] == text_ids[:-1]
        for byte_index in _INDEX_BYTES:
            hash_bytes = (hashes >> (8 * byte_index)).astype(np.int8)
            dimensions = hash_bytes & (N_DIMENSIONS - 1)
            signs = (hash_bytes >> 7 | 1).astype(np.int64)
            np.add.at(
                sums, row_offsets[1:] + dimensions[:-1], signs[:-1] * is_same_text
            )
            np.add.at(sums, row_offsets[:-1] + dimensions[1:], signs[1:] * is_same_text)
    sums = sums.reshape(N_BUCKETS, N_DIMENSIONS)
    used_buckets = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        [used_buckets, *np.ascontiguousarray(sums[used_buckets].T)],
        ["slot", *_VECTOR_COLUMNS],
    )


def _word_shape_ids(words: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(words)
    # Pad by one byte for the empty string, which can be in the vocabulary without being a token.
    first_class, last_class = _CLASS_OF_BYTE[
        np.pad(data, (0, 1))[[offsets[:-1], offsets[1:] - 1]]
    ]
    return first_class * (len(_CHAR_CLASSES) + 1) + last_class


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (N_BUCKETS - 1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
