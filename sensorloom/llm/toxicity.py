"""A toxicity classifier that scores texts after deobfuscating them.

Its features ("cues") are whole words and word prefixes, so one stem covers its inflections. Spark
counts them over the labelled texts and selects those associated with toxic labels. Weights come from
L1-regularised logistic regression and are non-negative, so benign padding cannot mask an insult.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    to_list_array,
    to_struct_array,
)
from sensorloom.llm.deobfuscation import TextRestorer, count_char_ngrams
from sensorloom.llm.fitting import MAX_LABELS, Adam, sample_labelled_docs, sigmoid
from sensorloom.llm.scratch import StoredTable, lend, share, materialize
from sensorloom.llm.texts import (
    Batches,
    Words,
    map_texts,
    normalise_texts,
    apply_text_udf,
)

# Prefix lengths, taken from a word plus a trailing space, so the longest matches the whole word.
CUE_LENGTHS = (3, 4, 5, 6, 7, 32)
# Cap on a word's count within one text; further repeats do not affect the score.
MAX_TERM_COUNT = 3

_MIN_LIFT = 5.0
_L1_PENALTY = 0.5
_PRIOR_SHARE = 0.1
_N_STEPS = 400
_LEARNING_RATE = 0.3
# Above this many cue counts, aggregate each step's gradient in Spark rather than on the driver.
_MAX_COLLECTED_COUNTS = 4_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: a character model of about 5 MB, plus the cues and their weights."""

    restorer: TextRestorer
    cues: pa.Array
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        text_ids, cue_ids, counts = _find_cues(
            normalise_texts(self.restorer.restore(texts)), self.cues
        )
        weighted_sums = np.bincount(
            text_ids, counts * self.weights[cue_ids], len(texts)
        )
        return pa.array(sigmoid(self.bias + weighted_sums))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> ToxicityModel:
    """Fit the character model on all `docs` and the cues on `labels` (doc_id, label; 1 is toxic).

    Uses at most `max_labels` labelled documents. Texts are deduplicated after normalisation and their
    labels averaged. Null labels are ignored. With no labels, every text scores about 0.1.
    """
    restorer = TextRestorer(count_char_ngrams(docs))
    shared_restorer = share(docs.sparkSession, restorer)
    restored = apply_text_udf(
        lambda texts: normalise_texts(shared_restorer.value.restore(texts)), "string"
    )
    labelled = sample_labelled_docs(docs, labels, max_labels).withColumn(
        "text", restored
    )
    dedup_aggs = F.min("doc_id").alias("doc_id"), F.avg("label").alias("label")
    training_df = materialize(labelled.groupBy("text").agg(*dedup_aggs)).rows
    cues = _select_cues(training_df)
    weights, bias = _fit_weights(_count_cues(training_df, cues), len(cues))
    return ToxicityModel(
        restorer, cues.filter(pa.array(weights > 0)), weights[weights > 0], bias
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add each document's toxicity probability, computed from its full text only.

    Texts without cues, including null and empty texts, get the model's minimum score. Every input
    row is preserved, including duplicates. An existing `column` is overwritten.
    """
    shared_model = share(docs.sparkSession, model)
    return docs.withColumn(
        column, apply_text_udf(lambda t: shared_model.value.scores(t), "double")
    )


def with_restored_text(
    docs: DataFrame, restorer: TextRestorer, column: str = "restored"
) -> DataFrame:
    """Add the deobfuscated text used by the classifier, for review. Nulls become empty strings."""
    shared_restorer = share(docs.sparkSession, restorer)
    return docs.withColumn(
        column, apply_text_udf(lambda t: shared_restorer.value.restore(t), "string")
    )


def _select_cues(training_df: DataFrame) -> pa.Array:
    """Select the cues with high lift in toxic texts relative to clean texts."""
    count_aggs = F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
    partial_counts = map_texts(
        training_df, _count_words, "word string, n_toxic double, n_clean double"
    )
    word_counts = materialize(partial_counts.groupBy("word").agg(*count_aggs)).rows
    total_toxic, total_clean = (n or 1.0 for n in word_counts.agg(*count_aggs).first())

    padded_word = F.concat("word", F.lit(" "))
    cue = F.explode(
        F.array_distinct(
            F.array(*(F.substring(padded_word, 1, n) for n in CUE_LENGTHS))
        )
    )
    lift = F.col("n_toxic") / (F.col("n_clean") + 1) * (total_clean / total_toxic)
    toxic_cues = (
        word_counts.withColumn("cue", cue)
        .groupBy("cue")
        .agg(*count_aggs)
        .filter((F.col("n_toxic") > 1) & (lift >= _MIN_LIFT))
    )
    return (
        toxic_cues.select("cue")
        .toArrow()["cue"]
        .combine_chunks()
        .cast(pa.string())
        .sort()
    )


def _count_cues(training_df: DataFrame, cues: pa.Array) -> StoredTable:
    """Materialise doc_id, label, cues and counts per text. `size` is the number of count entries."""

    def extract_cue_counts(texts: pa.Array) -> pa.Array:
        text_ids, cue_ids, counts = _find_cues(texts, shared_cues.value)
        offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        return to_struct_array(
            cues=to_list_array(cue_ids, offsets), counts=to_list_array(counts, offsets)
        )

    with lend(training_df.sparkSession, cues) as shared_cues:
        cue_counts = apply_text_udf(
            extract_cue_counts, "struct<cues:array<long>,counts:array<double>>"
        ).alias("found")
        rows = training_df.select("doc_id", "label", cue_counts).select(
            "doc_id", "label", "found.*"
        )
        return materialize(rows, weight=F.size("cues"))


def _count_words(chunks: Batches) -> Batches:
    for chunk in chunks:
        words = Words.split(chunk["text"])
        text_ids, word_ids, counts = _capped_term_counts(
            words, np.arange(len(words.codes))
        )
        labels = chunk["label"].to_numpy()[text_ids]
        n_words = len(words.vocabulary)
        yield pa.record_batch(
            {
                "word": words.vocabulary,
                "n_toxic": np.bincount(word_ids, counts * labels, n_words).astype(
                    float
                ),
                "n_clean": np.bincount(word_ids, counts * (1 - labels), n_words).astype(
                    float
                ),
            }
        )


def _find_cues(texts: pa.Array, cues: pa.Array) -> tuple[np.ndarray, ...]:
    """Return (text index, cue index, count) arrays for all matched cues, ordered by text."""
    words = Words.split(texts)
    padded_words = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), "", " "
    )
    prefixes = (
        pc.utf8_slice_codeunits(padded_words, 0, length) for length in CUE_LENGTHS
    )
    word_cues = np.column_stack(
        [pc.index_in(prefix, cues).fill_null(-1) for prefix in prefixes]
    )
    word_cues[:, 1:][word_cues[:, 1:] == word_cues[:, :-1]] = -1

    has_cue = (word_cues >= 0).any(axis=1)
    text_ids, word_ids, counts = _capped_term_counts(
        words, np.flatnonzero(has_cue[words.codes])
    )
    rows, columns = np.nonzero(word_cues[word_ids] >= 0)
    keys = text_ids[rows] << 32 | word_cues[word_ids[rows], columns]
    keys, inverse_indices = np.unique(keys, return_inverse=True)
    return (
        keys >> 32,
        keys & 0xFFFFFFFF,
        np.bincount(inverse_indices, counts[rows]).astype(float),
    )


def _capped_term_counts(words: Words, positions: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return (text index, word index, capped count) arrays for the tokens at `positions`."""
    keys = parent_indices(words.offsets)[positions] << 32 | words.codes[positions]
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, np.minimum(counts, MAX_TERM_COUNT)


def _fit_weights(cue_counts: StoredTable, n_cues: int) -> tuple[np.ndarray, float]:
    if cue_counts.size <= _MAX_COLLECTED_COUNTS:
        gradient_fn = partial(_gradient, cue_counts.rows.toArrow().sort_by("doc_id"))
    else:
        gradient_fn = partial(_distributed_gradient, cue_counts.rows)
    weights, bias = np.zeros(n_cues), np.zeros(1)
    optimiser = Adam([weights, bias])
    for learning_rate in np.linspace(_LEARNING_RATE, 0, _N_STEPS):
        gradient = gradient_fn(weights, bias)
        bias_gradient = gradient[-1] + sigmoid(bias) - _PRIOR_SHARE
        optimiser.step([gradient[:-1] + _L1_PENALTY, bias_gradient], learning_rate)
        np.maximum(weights, 0, out=weights)
    return weights, bias.item()


def _gradient(rows: pa.Table, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Return the log-loss gradient over `rows`: one entry per weight, then one for the bias."""
    (cue_ids, offsets), (counts, _) = flatten_lists(rows["cues"]), flatten_lists(
        rows["counts"]
    )
    text_ids = parent_indices(offsets)
    labels = rows["label"].to_numpy()
    residuals = (
        sigmoid(bias + np.bincount(text_ids, counts * weights[cue_ids], len(rows)))
        - labels
    )
    return np.append(
        np.bincount(cue_ids, counts * residuals[text_ids], len(weights)),
        residuals.sum(),
    )


def _distributed_gradient(
    rows: DataFrame, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Compute `_gradient` per partition and sum the results, without collecting `rows`."""

    def compute_partition_gradient(batches: Batches) -> Batches:
        total = np.zeros(n_params)
        for batch in batches:
            total += _gradient(pa.Table.from_batches([batch]), *shared_params.value)
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "slope": total[total != 0]}
        )

    n_params = len(weights) + 1
    with lend(rows.sparkSession, (weights, bias)) as shared_params:
        partial_gradients = rows.mapInArrow(
            compute_partition_gradient, "place long, slope double"
        )
        indices, values = (
            partial_gradients.groupBy("place").sum("slope").toArrow().columns
        )
    gradient = np.zeros(n_params)
    gradient[indices.to_numpy()] = values.to_numpy()
    return gradient
