"""Detect benchmark items in training texts, including edited or paraphrased copies.

Uses seed-and-extend search, with the items' rare word trigrams as seeds. The passage around each
seed hit is aligned with the item using word-level Smith-Waterman. A trigram is rare when the product
of its words' corpus frequencies is low, so an item stays detectable regardless of how often it
leaked or how many other items share its words.

Executors split the items into segments and select their seeds. If the segment table is small, the
items are broadcast one bounded shard at a time, and the corpus is never shuffled. Otherwise the
seeds are joined to the corpus trigrams, and items are never collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.arrays import (
    HashIndex,
    flatten_lists,
    from_matrix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
    to_matrix,
    to_struct_array,
)
from sensorloom.llm.scratch import lend, materialize
from sensorloom.llm.texts import (
    Batches,
    Words,
    map_texts,
    ngrams,
    normalise_texts,
    sanitize_text,
)
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.tables import get_job_dataset

MIN_SIMILARITY = 0.4
SHARD_BYTES = 8 << 20

SEED_WORDS = 3
# Longer items are split into overlapping segments of this many words.
SEGMENT_WORDS = 64
MATCH, MISMATCH, GAP = 2, -1, -1
# Shorter matches count only if they cover an entire item.
MIN_WORDS = 8

_MAX_SEED_PROBABILITY = 1e-7
_MIN_SEEDS = 8
# Words are counted per hash bucket. Collisions can only overestimate a word's frequency.
_WORD_BUCKETS = 1 << 16
# Size of the seed bitmap, which filters out most non-seed trigrams before the shuffle.
_SEED_BUCKETS = 1 << 26
_STRIDE = SEGMENT_WORDS // 2
_PASSAGE_WORDS = SEGMENT_WORDS + 3 * _STRIDE
_HITS_AT_ONCE = 1 << 18
_PASSAGE_BATCH_SIZE = 1_024
_LEAK_SCHEMA = "doc_id long, item_id long, score int, similarity double, first_word long, last_word long"


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the best alignment for each document and each item (item_id, text) it contains.

    Output columns are doc_id, item_id, score, similarity (the score as a fraction of the maximum),
    first_word and last_word. Texts are lowercased and stripped of punctuation, and word positions
    are zero-based in the normalised text. Ties go to the earliest alignment.

    Null and empty texts match nothing. An item of one or two words matches only a text of exactly
    those words. Duplicate ids, including null, are reported once. Long texts and items are not
    truncated, and extra columns are ignored. The result is empty if either input is empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    items = items.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    word_freqs = _compute_word_frequencies(texts)
    segments = materialize(
        _build_segment_table(items, word_freqs), weight=F.size("words")
    )
    if segments.is_small:
        alignments = _search_by_broadcast(
            texts, items, word_freqs, min_similarity, shard_bytes
        )
    else:
        alignments = _search_by_join(texts, segments.rows, min_similarity)

    rank = F.struct("similarity", "score", -F.col("first_word"), -F.col("last_word"))
    best = F.max_by(F.struct("score", "similarity", "first_word", "last_word"), rank)
    pairs = alignments.groupBy("doc_id", "item_id").agg(best.alias("best"))
    return pairs.select("doc_id", "item_id", "best.*")


def drop_leaks(
    docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Drop rows whose text contains an item, regardless of id. Other rows are unchanged."""
    text_hash = F.xxhash64(docs["text"])
    keyed_texts = docs.select(text_hash.alias("doc_id"), "text")
    leaked = materialize(
        find_leaks(keyed_texts, items, min_similarity).select("doc_id").distinct()
    ).lookup
    return docs.join(leaked, text_hash == leaked["doc_id"], "left_anti")


def align(segments: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's best Smith-Waterman score and its earliest end in the passage."""
    n_pairs, width = passages.shape
    gaps = GAP * np.arange(width, dtype=np.int16)
    row = np.zeros((n_pairs, width + 1), np.int16)
    best = np.zeros((n_pairs, width), np.int16)
    for words in segments.T:
        match_scores = np.where(
            passages == words[:, None], np.int16(MATCH), np.int16(MISMATCH)
        )
        from_above = np.maximum(
            np.maximum(row[:, :-1] + match_scores, row[:, 1:] + GAP), 0
        )
        # With a linear gap penalty, the horizontal recurrence reduces to a running maximum.
        row[:, 1:] = np.maximum.accumulate(from_above - gaps, axis=1) + gaps
        np.maximum(best, row[:, 1:], out=best)
    return best.max(axis=1), best.argmax(axis=1)


class Segments:
    """Benchmark items split into segments of up to `SEGMENT_WORDS` word hashes, with 50% overlap."""

    def __init__(self, items: pa.Table):
        words = Words.split(normalise_texts(items["text"].combine_chunks()))
        lengths = np.diff(words.offsets)
        counts = np.maximum(-(-lengths // _STRIDE) - 1, np.minimum(lengths, 1))
        item_idx = parent_indices(lengths_to_offsets(counts))
        self.lengths = np.minimum(lengths[item_idx], SEGMENT_WORDS)
        starts = np.minimum(
            concat_ranges(0 * counts, counts) * _STRIDE,
            lengths[item_idx] - self.lengths,
        )
        self.words = words.hashes()[
            concat_ranges(words.offsets[item_idx] + starts, self.lengths)
        ]
        self.offsets = lengths_to_offsets(self.lengths)
        self.item_ids = items["item_id"].combine_chunks().take(item_idx)

    def seeds(self, word_freqs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each seed's hash, segment index and position in the segment, in segment order."""
        trigrams, offsets = ngrams(self.words, self.offsets, SEED_WORDS)
        segment_idx = parent_indices(offsets)
        positions = np.arange(len(trigrams)) - offsets[segment_idx]
        starts = self.offsets[segment_idx] + positions
        words = self.words.take(starts[:, None] + np.arange(SEED_WORDS), mode="clip")
        probs = word_freqs[words % len(word_freqs)].prod(1)
        _, inverse, counts = np.unique(
            trigrams, return_inverse=True, return_counts=True
        )

        is_seed = probs <= _MAX_SEED_PROBABILITY
        is_seed[np.lexsort((probs, segment_idx))[positions < _MIN_SEEDS]] = True
        # Short items must match exactly, so a single trigram is enough to find every copy.
        is_long = self.lengths[segment_idx] > MIN_WORDS
        is_seed &= is_long
        # Also seed on the trigrams least shared with other items, even if their words are common.
        least_shared_first = np.lexsort((probs, counts[inverse], segment_idx))
        is_seed[least_shared_first[positions < np.where(is_long, _MIN_SEEDS, 1)]] = True
        return trigrams[is_seed], segment_idx[is_seed], positions[is_seed]


class SeedIndex:
    """Inverted index of rare trigrams. Every segment has seeds, even if all its words are common."""

    def __init__(self, segments: Segments, word_freqs: np.ndarray):
        trigrams, self._owners, self._places = segments.seeds(word_freqs)
        self._segments = segments
        self._index = HashIndex(trigrams)

    def leaks(
        self, docs: pa.RecordBatch, min_similarity: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield the alignments in a batch of documents that meet the match thresholds."""
        words = Words.split(normalise_texts(docs["text"]))
        segments = self._segments
        hashes = words.hashes()
        for doc_idx, segment_idx, start in self._passages(hashes, words.offsets):
            lengths = segments.lengths[segment_idx]
            queries = _windows(
                segments.words, segments.offsets, segment_idx, 0, lengths.max(), fill=0
            )
            passages = _windows(
                hashes, words.offsets, doc_idx, start, _PASSAGE_WORDS, fill=1
            )
            ids = {
                "doc_id": docs["doc_id"].take(doc_idx),
                "item_id": segments.item_ids.take(segment_idx),
            }
            yield _find_matching_alignments(
                ids, queries, lengths, passages, start, min_similarity
            )

    def _passages(
        self, hashes: np.ndarray, word_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate passages as (document index, segment index, start position).

        Seed hits on nearby diagonals share one passage. A phrase can occur in any number of texts
        and items, so hits are processed in batches to bound memory use.
        """
        trigrams, offsets = ngrams(hashes, word_offsets, SEED_WORDS)
        for positions, seeds in self._index.join_in_portions(trigrams, _HITS_AT_ONCE):
            doc_idx = np.searchsorted(offsets, positions, "right") - 1
            diagonals = positions - offsets[doc_idx] - self._places[seeds]
            starts = (diagonals // _STRIDE - 1) * _STRIDE
            candidates = np.unique(
                np.column_stack([doc_idx, self._owners[seeds], starts]), axis=0
            )
            for batch_start in range(0, len(candidates), _PASSAGE_BATCH_SIZE):
                yield candidates[batch_start : batch_start + _PASSAGE_BATCH_SIZE].T


def _find_matching_alignments(
    ids: dict[str, pa.Array],
    queries: np.ndarray,
    lengths: np.ndarray,
    passages: np.ndarray,
    starts: np.ndarray,
    min_similarity: float,
) -> pa.RecordBatch:
    """Align segment-passage pairs and return those that meet the score and similarity thresholds."""
    scores, match_ends = align(queries, passages)
    similarities = scores / (MATCH * lengths)
    meets_min_score = scores >= MATCH * np.minimum(lengths, MIN_WORDS)
    matches = np.flatnonzero(meets_min_score & (similarities >= min_similarity))

    # Align in reverse from the end of each match to find its start.
    prefixes = np.where(
        np.arange(_PASSAGE_WORDS) <= match_ends[matches, None], passages[matches], 1
    )
    match_starts = (
        _PASSAGE_WORDS - 1 - align(queries[matches, ::-1], prefixes[:, ::-1])[1]
    )
    return pa.record_batch(
        {
            **{name: values.take(matches) for name, values in ids.items()},
            "score": scores[matches].astype(np.int32),
            "similarity": similarities[matches],
            "first_word": starts[matches] + match_starts,
            "last_word": starts[matches] + match_ends[matches],
        }
    )


def _search_by_broadcast(
    texts: DataFrame,
    items: DataFrame,
    word_freqs: np.ndarray,
    min_similarity: float,
    shard_bytes: int,
) -> DataFrame:
    materialized = materialize(items, weight=F.octet_length("text") + SEGMENT_WORDS)
    n_shards = max(math.ceil(materialized.size / shard_bytes), 1)
    shard = F.pmod(F.hash("item_id", "text"), n_shards)
    alignments = get_job_dataset(texts.sparkSession)
    for shard_id in range(n_shards):
        segments = Segments(materialized.rows.filter(shard == shard_id).toArrow())
        _search_shard(
            texts, SeedIndex(segments, word_freqs), min_similarity, alignments
        )
    return alignments.read_as_stored(texts.sparkSession)


def _search_shard(
    texts: DataFrame, seeds: SeedIndex, min_similarity: float, target: Dataset
) -> None:
    def search(batches: Batches) -> Batches:
        for batch in batches:
            yield from index.value.leaks(batch, min_similarity)

    with lend(texts.sparkSession, seeds) as index:
        target.append(map_texts(texts, search, _LEAK_SCHEMA))


def _build_segment_table(items: DataFrame, word_freqs: np.ndarray) -> DataFrame:
    """Return each segment's item_id, words and seeds, with an id that is stable once materialized."""

    def split_items(batches: Batches) -> Batches:
        for batch in batches:
            segments = Segments(pa.Table.from_batches([batch]))
            trigrams, segment_idx, positions = segments.seeds(word_freqs)
            offsets = lengths_to_offsets(
                np.bincount(segment_idx, minlength=len(segments.lengths))
            )
            yield pa.record_batch(
                {
                    "item_id": segments.item_ids,
                    "words": to_list_array(
                        segments.words.view(np.int64), segments.offsets
                    ),
                    "seeds": to_list_array(
                        to_struct_array(gram=trigrams.view(np.int64), place=positions),
                        offsets,
                    ),
                }
            )

    schema = (
        "item_id long, words array<long>, seeds array<struct<gram:long,place:long>>"
    )
    return map_texts(items, split_items, schema).withColumn(
        "segment", F.monotonically_increasing_id()
    )


def _search_by_join(
    texts: DataFrame, segments: DataFrame, min_similarity: float
) -> DataFrame:
    """Find leaks like `SeedIndex.leaks`, by joining to a materialized segment table of any size."""

    def extract_passages(batches: Batches) -> Batches:
        for batch in batches:
            words = Words.split(normalise_texts(batch["text"]))
            starts, offsets = flatten_lists(pa.chunked_array([batch["starts"]]))
            hashes = words.hashes()
            locations = np.stack([parent_indices(offsets), starts])
            for batch_start in range(0, len(starts), _PASSAGE_BATCH_SIZE):
                doc_idx, start = locations[
                    :, batch_start : batch_start + _PASSAGE_BATCH_SIZE
                ]
                passages = _windows(
                    hashes, words.offsets, doc_idx, start, _PASSAGE_WORDS, fill=1
                )
                ids = {name: batch[name].take(doc_idx) for name in ("doc_id", "key")}
                passages = from_matrix(passages.view(np.int64))
                yield pa.record_batch({**ids, "start": start, "passage": passages})

    def align_candidates(batches: Batches) -> Batches:
        for batch in batches:
            for batch_start in range(0, len(batch), _PASSAGE_BATCH_SIZE):
                pairs = pa.Table.from_batches(
                    [batch.slice(batch_start, _PASSAGE_BATCH_SIZE)]
                )
                ids = {
                    name: pairs[name].combine_chunks() for name in ("doc_id", "item_id")
                }
                queries = to_matrix(pairs["words"])
                passages = to_matrix(pairs["passage"])
                lengths = pairs["length"].to_numpy()
                starts = pairs["start"].to_numpy()
                yield _find_matching_alignments(
                    ids, queries, lengths, passages, starts, min_similarity
                )

    # Passages come from each row's own text, so a join key collision only adds alignments.
    keyed_texts = texts.withColumn("key", F.xxhash64("text"))
    candidates = _find_candidate_passages(
        keyed_texts, segments.select("segment", F.inline("seeds"))
    )
    starts_by_key = candidates.groupBy("key").agg(
        F.collect_set("start").alias("starts")
    )
    schema = "doc_id long, key long, start long, passage array<long>"
    doc_passages = map_texts(
        keyed_texts.join(starts_by_key, "key"), extract_passages, schema
    )
    segment_words = segments.select(
        "segment", "item_id", "words", F.size("words").alias("length")
    )
    with_words = candidates.join(segment_words.hint("merge"), "segment")
    return with_words.join(doc_passages.hint("merge"), ["key", "start"]).mapInArrow(
        align_candidates, _LEAK_SCHEMA
    )


def _find_candidate_passages(keyed_texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the text key, segment id and start position of each passage with a seed hit."""

    def filter_trigrams(batches: Batches) -> Batches:
        for batch in batches:
            words = Words.split(normalise_texts(batch["text"]))
            trigrams, offsets = ngrams(words.hashes(), words.offsets, SEED_WORDS)
            trigrams = trigrams.view(np.int64)
            candidates = np.flatnonzero(
                broadcast.value[trigrams % _SEED_BUCKETS // 64] >> trigrams % 64 & 1
            )
            doc_idx = np.searchsorted(offsets, candidates, "right") - 1
            keys = batch["key"].take(doc_idx)
            positions = candidates - offsets[doc_idx]
            yield pa.record_batch(
                {"key": keys, "gram": trigrams[candidates], "position": positions}
            )

    block = F.floor(F.pmod("gram", F.lit(_SEED_BUCKETS)) / 64)
    mask = F.expr("shiftleft(1L, int(pmod(gram, 64)))")
    blocks, masks = seeds.groupBy(block).agg(F.bit_or(mask)).toArrow().columns
    bitmap = np.zeros(_SEED_BUCKETS // 64, np.int64)
    bitmap[blocks.to_numpy()] = masks.to_numpy()

    start = (F.floor((F.col("position") - F.col("place")) / _STRIDE) - 1) * _STRIDE
    with lend(keyed_texts.sparkSession, bitmap) as broadcast:
        probes = map_texts(
            keyed_texts, filter_trigrams, "key long, gram long, position long"
        )
        hits = probes.join(seeds.hint("merge"), "gram")
        return materialize(
            hits.select("key", "segment", start.alias("start")).distinct()
        ).rows


def _compute_word_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the smoothed relative frequency of each word hash bucket in the corpus."""

    def count_words(batches: Batches) -> Batches:
        counts = np.zeros(_WORD_BUCKETS, np.int64)
        for batch in batches:
            words = Words.split(normalise_texts(batch["text"]))
            occurrences = np.bincount(words.codes, minlength=len(words.vocabulary))
            np.add.at(counts, words.vocabulary_hashes() % _WORD_BUCKETS, occurrences)
        yield pa.record_batch({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = map_texts(texts.select("text"), count_words, "slot long, n long")
    buckets, totals = partial_counts.groupBy("slot").sum("n").toArrow().columns
    counts = np.zeros(_WORD_BUCKETS)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return (counts + 1) / (counts.sum() + 1)


def _windows(
    values: np.ndarray,
    offsets: np.ndarray,
    list_idx: np.ndarray,
    start,
    width: int,
    fill: int,
) -> np.ndarray:
    """Slice `width` values from `start` in each selected list, padding out of bounds with `fill`."""
    positions = (offsets[list_idx] + start)[:, None] + np.arange(width)
    in_bounds = (positions >= offsets[list_idx, None]) & (
        positions < offsets[list_idx + 1, None]
    )
    return np.where(in_bounds, values.take(positions, mode="clip"), fill)
