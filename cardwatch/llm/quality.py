"""Document quality classifier: a linear SVM over binary n-gram features scaled by Naive Bayes ratios (NBSVM).

See Wang and Manning, "Baselines and Bigrams" (2012), and Hsieh et al., "A Dual Coordinate Descent Method for
Large-scale Linear SVM" (2008). Features are n-grams of raw words and of word shapes such as `Aa.` or `A!`, with a
special shape for a word that repeats the previous one. Shapes generalise to words and languages without labelled data.
"""

from __future__ import annotations

import itertools
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import ragged, words
from cardwatch.llm.supervised import SigmoidCalibrator, sample_labelled_documents

_REPEATED_WORD_HASH = np.uint64(1)
_CALIBRATION_FOLDS = 3

# Map uppercase letters to A, lowercase letters and non-ASCII bytes to a, and digits to 0. Other bytes are unchanged.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class QualityConfig:
    """Training settings. The sample is limited to `max_examples` labelled documents and `max_bytes` of text.

    N-grams are hashed to `feature_bits` bits and ignored unless they occur in at least `min_examples` examples. `cost`
    is the SVM's C parameter, which trades off hinge loss against regularisation.
    """

    max_examples: int = 8_000
    max_bytes: int = 32 << 20
    word_order: int = 2
    shape_order: int = 4
    feature_bits: int = 20
    min_examples: int = 2
    cost: float = 1.0
    tolerance: float = 0.05
    max_epochs: int = 50


def _shape_hashes(vocabulary: pa.Array) -> np.ndarray:
    data, offsets = ragged.to_ragged_bytes(vocabulary)
    char_classes = np.frombuffer(data.tobytes().translate(_WORD_SHAPE_TABLE), np.uint8)
    run_start_mask = ragged.is_run_start(char_classes)
    run_start_mask[offsets[:-1]] = True
    shapes = ragged.as_binary(
        char_classes[run_start_mask], ragged.lengths_to_offsets(run_start_mask)[offsets]
    ).dictionary_encode()
    # Rehash so that the shape `a` and the word `a` are different features.
    return ragged.mix64(words.hash_words(shapes.dictionary))[shapes.indices.to_numpy()]


def extract_ngram_features(
    texts: pa.Array, config: QualityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text as a ragged array."""
    word_ids, offsets, vocabulary = words.split_words(texts, words.IDENTITY_TABLE)
    text_ids = ragged.parent_indices(offsets)
    run_start_mask = ragged.is_run_start(word_ids) | ragged.is_run_start(text_ids)
    shape_hashes = np.where(
        run_start_mask, _shape_hashes(vocabulary)[word_ids], _REPEATED_WORD_HASH
    )
    ngrams = itertools.chain(
        words.ngram_hashes(
            words.hash_words(vocabulary)[word_ids], offsets, config.word_order
        ),
        words.ngram_hashes(shape_hashes, offsets, config.shape_order),
    )
    bits = config.feature_bits
    mask = (1 << config.feature_bits) - 1
    dtype = np.min_scalar_type(len(texts) << bits)
    text_prefix = text_ids.astype(dtype) << bits
    packed_keys = np.sort(
        np.concatenate(
            [
                (text_prefix | hashes.astype(dtype) & mask)[is_valid]
                for hashes, is_valid in ngrams
            ]
        )
    )
    packed_keys = packed_keys[ragged.is_run_start(packed_keys)]
    return (packed_keys & mask).astype(np.int32), np.searchsorted(
        packed_keys, np.arange(len(texts) + 1, dtype=dtype) << bits
    )


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty))
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def _row_norms(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return smoothed L2 norms that scale rows to just under unit length, so text size does not dominate the margin."""
    return np.sqrt(_row_sums(values**2, offsets) + 1)


@dataclass(frozen=True)
class Hyperplane:
    """The SVM's `weights` and `bias`, and the log-count `ratios` used to scale its binary features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values = self.ratios[features]
        return (
            _row_sums(values * self.weights[features], offsets)
            / _row_norms(values, offsets)
            + self.bias
        )


def log_count_ratios(
    features: np.ndarray, is_positive: np.ndarray, config: QualityConfig
) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed relative frequency in class 1 to that in class 0."""
    pos_counts, neg_counts = np.zeros((2, 1 << config.feature_bits), np.int64)
    np.add.at(pos_counts, features[is_positive], 1)
    np.add.at(neg_counts, features[~is_positive], 1)
    is_frequent = pos_counts + neg_counts >= config.min_examples
    pos_counts = pos_counts[is_frequent] + 1
    neg_counts = neg_counts[is_frequent] + 1
    ratios = np.zeros(len(is_frequent), np.float32)
    ratios[is_frequent] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def fit_hyperplane(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, config: QualityConfig
) -> Hyperplane:
    """Minimise the hinge loss by dual coordinate descent, with balanced class weights.

    Each epoch visits the examples that violate the KKT optimality conditions by more than the tolerance.
    """
    lengths = np.diff(offsets)
    signs = np.where(labels, 1.0, -1.0)
    ratios = log_count_ratios(features, np.repeat(labels, lengths), config)
    values = ratios[features]
    values /= np.repeat(_row_norms(values, offsets).astype(np.float32), lengths)
    hessian_diag = _row_sums(values**2, offsets) + 1
    upper_bounds = (
        config.cost
        * len(labels)
        / (2 * np.where(labels, labels.sum(), (~labels).sum()))
    )

    duals = np.zeros(len(labels))
    weights = np.zeros_like(ratios)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(config.max_epochs):
        slack = 1 - signs * (_row_sums(values * weights[features], offsets) + bias)
        violates_kkt = (slack > config.tolerance) & (duals < upper_bounds) | (
            slack < -config.tolerance
        ) & (duals > 0)
        if not violates_kkt.any():
            break
        for i in rng.permutation(np.flatnonzero(violates_kkt)):
            row_slice = slice(offsets[i], offsets[i + 1])
            gradient = (
                signs[i]
                * (weights.take(features[row_slice]) @ values[row_slice] + bias)
                - 1
            )
            new_dual = min(
                max(duals[i] - gradient / hessian_diag[i], 0), upper_bounds[i]
            )
            if step := float((new_dual - duals[i]) * signs[i]):
                weights[features[row_slice]] += step * values[row_slice]
                duals[i], bias = new_dual, bias + step
    return Hyperplane(ratios, weights, bias)


@dataclass(frozen=True)
class QualityModel:
    config: QualityConfig
    hyperplane: Hyperplane
    sigmoid: SigmoidCalibrator

    def score(self) -> Column:
        """Return the probability that a row's full `text` has label 1. The model size is fixed by `feature_bits`."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.sigmoid(
                    self.hyperplane.margins(*extract_ngram_features(texts, self.config))
                )
            )

        return ragged.map_texts(score_batch, "double")


def _collect_training_data(
    sample: DataFrame, config: QualityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect features, per-example feature counts and labels to the driver in a partitioning-independent order."""

    def encode_features(texts: pa.Array) -> pa.Array:
        return ragged.as_binary(*extract_ngram_features(texts, config))

    sort_key_col = F.xxhash64("text", "label")
    features_col = ragged.map_texts(encode_features, "binary")
    sort_keys, labels, vectors = (
        sample.select(sort_key_col, "label", features_col).toArrow().columns
    )
    order = np.argsort(sort_keys.to_numpy())
    buffers = [vectors[i].as_buffer() for i in order.tolist()]
    lengths = np.array([len(buffer) // 4 for buffer in buffers], np.int64)
    return (
        np.frombuffer(b"".join(buffers), np.int32),
        lengths,
        labels.to_numpy().astype(bool)[order],
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig()
) -> QualityModel:
    """Train a quality model on the documents with a `doc_id` and `label` in `labels`; see `sample_labelled_documents`.

    Probabilities are calibrated on cross-validated margins. Without examples of both classes, every text gets the same
    score: the smoothed positive rate, which is 0.5 if there are no labels.
    """
    features, lengths, y_true = _collect_training_data(
        sample_labelled_documents(docs, labels, config.max_examples, config.max_bytes),
        config,
    )

    def select_examples(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return features[np.repeat(mask, lengths)], ragged.lengths_to_offsets(
            lengths[mask]
        )

    folds = np.arange(len(y_true)) % _CALIBRATION_FOLDS
    margins = np.zeros(len(y_true))
    for held_out in folds == np.arange(_CALIBRATION_FOLDS)[:, None]:
        margins[held_out] = fit_hyperplane(
            *select_examples(~held_out), y_true[~held_out], config
        ).margins(*select_examples(held_out))
    hyperplane = fit_hyperplane(
        features, ragged.lengths_to_offsets(lengths), y_true, config
    )
    return QualityModel(config, hyperplane, SigmoidCalibrator.fit(margins, y_true))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, using only its text. Null and empty texts are scored by the bias term."""
    return docs.select("doc_id", model.score().alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving all columns. Does not require a shuffle."""
    return docs.filter(model.score() >= threshold)
