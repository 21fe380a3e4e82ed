"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.documents import text_or_empty
from cardwatch.sources.folders import materialize

_BYTES_PER_EXAMPLE = 64
_NEWTON_STEPS = 100


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample up to `max_examples` labelled ids by hash and return distinct rows of full `text` and Boolean `label`.

    `labels` has a `doc_id` and a `label` of 0 or 1; rows where either is null are ignored. If the total size exceeds
    `max_bytes`, the longest texts are dropped. A text with both labels appears once per label.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("label").cast("int") == 1).alias("label")
    ).dropna()
    # Materialize so that the per-partition samples are merged on executors and only `max_examples` rows are broadcast.
    sampled_labels = materialize(
        valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    size = (F.octet_length("text") + _BYTES_PER_EXAMPLE).alias("size")
    examples = materialize(texts.select("text", "label").distinct().select("*", size))
    sizes, counts = (
        np.array(sorted(examples.groupBy("size").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    size_cutoff = sizes[np.cumsum(sizes * counts) <= max_bytes].max(initial=0)
    return examples.filter(F.col("size") <= int(size_cutoff)).drop("size")


@dataclass(frozen=True)
class SigmoidCalibrator:
    """Maps a raw score to the probability of the positive class."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> SigmoidCalibrator:
        """Fit using Platt scaling. Smoothed targets keep the slope finite when the classes are perfectly separable.

        If the scores are uninformative or only one class is present, the model predicts the smoothed positive rate.
        """
        positives = int(labels.sum())
        negatives = int((~labels).sum())
        coefficients = np.array([0.0, np.log((positives + 1) / (negatives + 1))])
        if not (positives and negatives and np.ptp(scores) > 0):
            return cls(*coefficients.tolist())
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design_matrix = np.column_stack([scores, np.ones(len(scores))])

        def loss(parameters: np.ndarray) -> float:
            logits = design_matrix @ parameters
            return np.sum(np.logaddexp(0, logits) - targets * logits)

        for _ in range(_NEWTON_STEPS):
            probabilities = cls(*coefficients)(scores)
            hessian = design_matrix.T @ (
                design_matrix * (probabilities * (1 - probabilities))[:, None]
            )
            step = np.linalg.pinv(hessian) @ design_matrix.T @ (targets - probabilities)
            while loss(coefficients + step) > loss(coefficients):
                step /= 2
            coefficients += step
            if np.abs(step).max() < 1e-8:
                break
        return cls(*coefficients.tolist())
