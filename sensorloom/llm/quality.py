"""Text quality classifier using pooled word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.arrays import flatten_lists, from_matrix
from sensorloom.llm.fitting import MAX_LABELS, Adam, sample_labelled_docs, sigmoid
from sensorloom.llm.scratch import share
from sensorloom.llm.texts import apply_text_udf
from sensorloom.llm.word_vectors import N_POOLED, fit_word_vectors, pool_word_vectors

N_HIDDEN = 32
CALIBRATION_FOLDS = 5

_N_STEPS = 1_500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_INPUT_L1_PENALTY = 3e-4
_TEMPERATURES = np.geomspace(0.125, 8, 121)


@dataclass(frozen=True)
class Network:
    """Feed-forward network with standardised inputs, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int) -> "Network":
        """Minimise log loss on random mini-batches. With no training rows, every logit is 0."""
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        parameters = [
            rng.normal(0, 0.1 / np.sqrt(n_features), (n_features, N_HIDDEN)),
            np.zeros(N_HIDDEN),
            np.zeros(N_HIDDEN),
            np.zeros(1),
        ]
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), *parameters)
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, *parameters)
        optimiser = Adam(parameters)
        for learning_rate in np.linspace(_LEARNING_RATE, 0, _N_STEPS):
            batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
            optimiser.step(
                network._gradients(features[batch_idx], labels[batch_idx]),
                learning_rate,
            )
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1 for each row."""
        return self._layers(features)[-1]

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        inputs, hidden, logits = self._layers(features)
        errors = (sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_errors + _INPUT_L1_PENALTY * np.sign(self.hidden_weights),
            hidden_errors.sum(axis=0),
            hidden.T @ errors + _WEIGHT_DECAY * self.output_weights,
            errors.sum(keepdims=True),
        ]


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters needed for scoring. About 8 MB, regardless of corpus size."""

    vectors: np.ndarray
    network: Network
    temperature: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the calibrated probability that each text is high quality."""
        return pa.array(
            sigmoid(
                self.network.logits(pool_word_vectors(self.vectors, texts))
                / self.temperature
            )
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS, seed: int = 0
) -> QualityModel:
    """Fit word vectors on all `docs` and the network on `labels` (doc_id, label; 1 is high quality).

    Uses at most `max_labels` labelled documents and collects only their pooled vectors, not the text.
    Every fifth one is held out for temperature calibration. Null labels are ignored. If there are
    no labels, every text scores 0.5.
    """
    vectors = fit_word_vectors(docs)
    vectors_bc = share(docs.sparkSession, vectors)
    pooled = apply_text_udf(
        lambda texts: from_matrix(pool_word_vectors(vectors_bc.value, texts)),
        "array<float>",
    )
    sample = sample_labelled_docs(docs, labels, max_labels)
    sample = sample.select(
        "label", F.xxhash64("doc_id").alias("hash"), pooled.alias("pooled")
    )
    table = sample.toArrow().sort_by([("label", "ascending"), ("hash", "ascending")])

    features = flatten_lists(table["pooled"])[0].reshape(-1, N_POOLED)
    targets = table["label"].to_numpy()
    is_holdout = np.arange(1, len(table) + 1) % CALIBRATION_FOLDS == 0
    network = Network.fit(features[~is_holdout], targets[~is_holdout], seed)
    temperature = fit_temperature(
        network.logits(features[is_holdout]), targets[is_holdout]
    )
    return QualityModel(vectors, network, temperature)


def with_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add the probability that each document is high quality, based only on its full text.

    Null, empty and blank texts are all scored as having no words. Returns one row per input row,
    including duplicates. Overwrites `column` if it already exists.
    """
    return docs.withColumn(column, _score(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, with their columns unchanged."""
    return docs.filter(_score(docs, model) >= min_score)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (divisor of `logits`) that minimises log loss, or 1 for empty input.

    Targets are smoothed as in Platt scaling to avoid overconfidence on small, separable samples.
    """
    if not len(labels):
        return 1.0
    n_positive = np.count_nonzero(labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            np.argmin((np.logaddexp(0, scaled) - targets * scaled).sum(axis=1))
        ]
    )


def _score(docs: DataFrame, model: QualityModel) -> Column:
    model_bc = share(docs.sparkSession, model)
    return apply_text_udf(lambda texts: model_bc.value.scores(texts), "double")
