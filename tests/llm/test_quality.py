from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from cardwatch.llm import quality
from cardwatch.llm.quality import QualityConfig
from cardwatch.llm.supervised import SigmoidCalibrator, sample_labelled_documents
from tests.llm.corpora import documents, generate_prose
from tests.support import index_by

LABELS_SCHEMA = "doc_id bigint, label int"


def make_low_quality_text(text: str, variant: int) -> str:
    """Return a synthetic low-quality version of the text: all caps, repeated words or breadcrumb links."""
    words = text.split()
    return [
        text.upper(),
        " ".join(word for word in words[:20] for _ in range(6)),
        " > ".join(words),
    ][variant % 3]


def test_classifier_generalises_to_unseen_documents_and_vocabulary(spark):
    texts = [
        generate_prose(
            20 + 7 * (seed % 100), seed, vocabulary=300 if seed < 200 else 10**9
        )
        for seed in range(300)
    ]
    is_high_quality = {doc_id: doc_id % 4 > 0 for doc_id in range(300)}
    docs = documents(
        spark,
        (
            (
                doc_id,
                (
                    text
                    if is_high_quality[doc_id]
                    else make_low_quality_text(text, doc_id)
                ),
            )
            for doc_id, text in enumerate(texts)
        ),
    )
    labels = [(doc_id, int(is_high_quality[doc_id])) for doc_id in range(200)] + [
        (None, 1),
        (200, None),
        (10**6, 0),
        (1, 1),
    ]
    model = quality.fit_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    scores = index_by("doc_id", quality.score_quality(docs, model), "score")
    assert {doc_id: score >= 0.7 for doc_id, score in scores.items()} == is_high_quality
    assert set(index_by("doc_id", quality.drop_low_quality(docs, model, 0.7))) == set(
        filter(is_high_quality.get, is_high_quality)
    )

    retrained_model = quality.fit_quality(
        docs.repartition(7), spark.createDataFrame(labels[::-1], LABELS_SCHEMA)
    )
    assert index_by(
        "doc_id", quality.score_quality(docs.repartition(2), retrained_model), "score"
    ) == pytest.approx(scores)


def test_ngram_features_are_binary_and_do_not_span_documents():
    features, offsets = quality.extract_ngram_features(
        pa.array([b"a b " * 5, b"", b"a b " * 50, b"c"]), QualityConfig()
    )
    few_repeats, empty, many_repeats, single_word = (
        part.tolist() for part in np.split(features, offsets[1:-1])
    )
    # Two unigrams, two bigrams, and four word-shape n-grams (a single shape, n = 1 to 4).
    assert few_repeats == many_repeats and (
        len(few_repeats),
        len(empty),
        len(single_word),
    ) == (8, 0, 2)


def test_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(0)
    indicators = rng.random((60, 8)) < 0.5
    labels = (indicators[:, 0] | indicators[:, 1]) ^ (rng.random(60) < 0.1)
    features = np.nonzero(indicators)[1]
    offsets = np.append(0, indicators.sum(axis=1).cumsum())
    config = QualityConfig(feature_bits=3, tolerance=1e-4, max_epochs=5000)
    hyperplane = quality.fit_hyperplane(features, offsets, labels, config)

    pos_counts = indicators[labels].sum(axis=0) + 1
    neg_counts = indicators[~labels].sum(axis=0) + 1
    assert hyperplane.ratios == pytest.approx(
        np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())),
        abs=1e-6,
    )

    def objective(params: np.ndarray) -> float:
        margins = quality.Hyperplane(
            hyperplane.ratios, params[:-1], params[-1]
        ).margins(features, offsets)
        losses = np.maximum(0, 1 - np.where(labels, margins, -margins))
        return params @ params / 2 + 30 * (
            losses[labels].mean() + losses[~labels].mean()
        )

    fitted_params = np.append(hyperplane.weights, hyperplane.bias)
    assert objective(fitted_params) < min(
        objective(fitted_params + noise) for noise in rng.normal(0, 0.02, (500, 9))
    )


def test_sigmoid_calibrator_recovers_known_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    calibrator = SigmoidCalibrator.fit(
        scores, rng.random(20_000) < SigmoidCalibrator(2.0, -1.0)(scores)
    )
    assert (calibrator.slope, calibrator.intercept) == pytest.approx(
        (2.0, -1.0), abs=0.1
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs = documents(spark, [(1, "a b"), (2, None), (3, "c")])
    model = quality.fit_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row.score for row in quality.score_quality(docs, model).collect()
    ] == pytest.approx([score] * 3)


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, ((doc_id, "x" * 1000 * doc_id) for doc_id in range(50)))
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(50)], LABELS_SCHEMA
    )
    assert (
        sample_labelled_documents(
            docs, labels_df, max_examples=10, max_bytes=10**9
        ).count()
        == 10
    )
    assert (
        sample_labelled_documents(
            docs, labels_df, max_examples=50, max_bytes=7000
        ).count()
        == 4
    )
