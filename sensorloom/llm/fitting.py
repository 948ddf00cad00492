"""Training utilities shared by both classifiers: labelled text sampling and an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.texts import sanitize_text

MAX_LABELS = 50_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample up to `max_labels` documents by id hash, returning their doc_id, label and text.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids are resolved by taking the
    maximum label and the maximum text.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    labelled_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._n_steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Take one descent step, changing each parameter by up to roughly `learning_rate`."""
        self._n_steps += 1
        bias_correction1 = 1 - self._MEAN_DECAY**self._n_steps
        bias_correction2 = 1 - self._SQUARE_DECAY**self._n_steps
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += (1 - self._MEAN_DECAY) * (gradient - exp_avg)
            exp_avg_sq += (1 - self._SQUARE_DECAY) * (gradient**2 - exp_avg_sq)
            param -= (
                learning_rate
                * (exp_avg / bias_correction1)
                / (np.sqrt(exp_avg_sq / bias_correction2) + 1e-8)
            )
