from __future__ import annotations

import dataclasses
import math
import random
from collections import Counter

import numpy as np
import pytest

from cardwatch.llm import bloom, language_model, unigrams
from cardwatch.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_texts,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose, word
from tests.support import index_by


def generate_markov_text(num_steps: int, seed: int) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(num_steps):
        word_ids.append((2 * word_ids[-1] + rng.randint(0, 1)) % 31)
    return " ".join(map(word, word_ids))


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_markov_text(500, seed) for seed in range(40)),
    generate_prose(5000, 1),
    generate_prose(5000, 1),
]
HELD_OUT_TEXTS = [
    generate_markov_text(500, 100),
    " ".join(sorted(generate_markov_text(500, 100).split())),
    generate_prose(60_000, 2),
    "never seen " * 200,
]


def tokens_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def compute_reference_scores(
    texts: list[str | None], config: LanguageModelConfig
) -> list[float]:
    """Score texts with a reference model that uses quantised counts from a dictionary instead of a Bloom filter."""

    def extract_ngrams(text: str | None) -> list[list[tuple]]:
        tokens = [b"", *tokens_of(text)]
        ends = range(2, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in range(1, min(config.order, end) + 1)]
            for end in ends
        ]

    def get_quantised_count(ngram: tuple) -> float:
        upper_bound = 2 ** counts[ngram].bit_length()
        return math.sqrt(upper_bound / 2 * (upper_bound - 1))

    def estimate_probability(unigram: tuple, *higher_order_ngrams: tuple) -> float:
        probability = (get_quantised_count(unigram) + config.pseudocount) / denominator
        for ngram in higher_order_ngrams:
            prior = (
                config.prior_strength
                + config.prior_per_count * get_quantised_count(ngram[:-1])
            )
            probability = (get_quantised_count(ngram) + prior * probability) / (
                get_quantised_count(ngram[:-1]) + prior
            )
        return probability

    counts = Counter(
        ngram
        for text in TRAINING_TEXTS
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    denominator = config.pseudocount + sum(
        n + config.pseudocount for ngram, n in counts.items() if len(ngram) == 1
    )
    return [
        sum(
            math.log10(min(estimate_probability(*ngrams), 1))
            for ngrams in extract_ngrams(text)
        )
        for text in texts
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = np.append(rng.zipf(2, 50_000), np.zeros(50_000, int))
    segment = bloom.build_segment(keys[counts > 0], counts[counts > 0])
    levels = bloom.probe(
        segment, np.array([0, len(segment)]), np.zeros(len(keys), int), keys
    )
    errors = levels - np.array([count.bit_length() for count in counts.tolist()])
    assert errors.min() == 0 and np.mean(errors > 0) < 0.015
    assert segment.nbytes < 3 * 50_000


@pytest.mark.parametrize("max_broadcast_tokens", [20, 10**6])
def test_unigram_baseline_is_exact_regardless_of_broadcast_limit(
    spark, max_broadcast_tokens
):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens_of(text))
    vocabulary = unigrams.count_unigrams(
        documents(spark, enumerate(TRAINING_TEXTS)), max_broadcast_tokens
    )
    assert (vocabulary.total, vocabulary.distinct) == (counts.total(), len(counts))
    texts = TRAINING_TEXTS + HELD_OUT_TEXTS
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    rows = sorted(
        unigrams.compute_baseline_scores(
            documents(spark, enumerate(texts)), vocabulary, 0.1, ["doc_id"]
        ).collect()
    )
    for row, tokens in zip(rows, map(tokens_of, texts), strict=True):
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / denominator) for token in tokens)
        )


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_model_regardless_of_broadcast_limit(
    spark, monkeypatch, order
):
    config = LanguageModelConfig(order=order, ngrams_per_segment=10_000)
    texts = HELD_OUT_TEXTS + TRAINING_TEXTS
    model = fit_language_model(documents(spark, enumerate(TRAINING_TEXTS)), config)
    docs = documents(spark, enumerate(texts))
    rows = sorted(score_texts(docs, model).collect())
    assert [row.score for row in rows] == pytest.approx(
        compute_reference_scores(texts, config), rel=0.01, abs=2
    )
    in_order, out_of_order = rows[:2]
    assert (
        in_order.score > in_order.base_score + 100
        and out_of_order.score < out_of_order.base_score
    )

    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 50_000)
    partial_broadcast_model = dataclasses.replace(
        model, config=dataclasses.replace(config, max_broadcast_bytes=5000)
    )
    assert index_by("doc_id", score_texts(docs, partial_broadcast_model), "score") == {
        row.doc_id: row.score for row in rows
    }


def test_model_trained_on_empty_corpus_scores_zero(spark):
    scored_df = score_texts(
        documents(spark, [(1, "a b"), (2, None)]),
        fit_language_model(documents(spark, [])),
    )
    assert sorted(map(tuple, scored_df.collect())) == [
        (1, 0.0, 3, 0, 0.0),
        (2, 0.0, 1, 0, 0.0),
    ]
