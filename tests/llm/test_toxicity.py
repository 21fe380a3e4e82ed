"""Tests for toxicity scoring. All insults and their obfuscated variants are synthetic test data."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.llm import toxicity
from cardwatch.llm.lexicon import Lexicon, fold
from tests.llm.corpora import documents, generate_prose
from tests.support import index_by

LABELS_SCHEMA = "doc_id bigint, label int"
PHRASE_STRATEGY = st.lists(
    st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3
).map(tuple)
LEXICON = Lexicon(
    {"idiot*": 1.0, "trash": 0.5, "worthless": 2.0, "get lost": 3.0, "*笨蛋*": 1.0},
    ["trash can"],
)


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("You IDIOT!!", {1: 1.0}),
        ("1d10ts and id!ots", {0: 1.0, 2: 1.0}),
        ("tr@$h, worth1e$$", {0: 0.5, 1: 2.0}),
        (
            "\N{CYRILLIC CAPITAL LETTER TE}r\N{GREEK SMALL LETTER ALPHA}sh ｔｒａｓｈ",
            {0: 0.5, 1: 0.5},
        ),
        ("tra\N{ZERO WIDTH SPACE}sh—“trash” trash$$$", {0: 0.5, 1: 0.5, 2: 0.5}),
        ("Get,\nlost", {0: 3.0}),
        ("你是笨蛋吗", {0: 1.0}),
        ("trash in the tr4sh can", {0: 0.5}),
        ("trash candy", {0: 0.5}),
        ("trashy nonidiot 10107", {}),
        ("", {}),
    ],
)
def test_lexicon_handles_obfuscation_word_boundaries_and_exceptions(text, hits):
    assert LEXICON.hits(fold(text)) == hits


@given(
    st.dictionaries(PHRASE_STRATEGY, st.floats(0.1, 9)),
    st.lists(PHRASE_STRATEGY, max_size=2),
    st.lists(PHRASE_STRATEGY),
)
@settings(deadline=None)
def test_automaton_matches_brute_force(entries, exceptions, phrases):
    words, expected = sum(phrases, ()), {}

    def find_spans(phrase: tuple) -> list[tuple[int, int]]:
        return [
            (i, i + len(phrase))
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        ]

    for entry, weight in entries.items():
        for start, end in find_spans(entry):
            if not any(
                exc_start <= start and end <= exc_end
                for phrase in exceptions
                for exc_start, exc_end in find_spans(phrase)
            ):
                expected[start] = max(weight, expected.get(start, 0))
    lexicon = Lexicon(
        {" ".join(entry): weight for entry, weight in entries.items()},
        map(" ".join, exceptions),
    )
    assert lexicon.hits(list(words)) == expected


def test_density_is_normalized_by_full_text_length(spark):
    docs_df = documents(
        spark, enumerate(["worthless trash", "fine " * 199_989 + "worthless", None])
    )
    densities = index_by(
        "doc_id",
        docs_df.withColumn("density", toxicity.density(LEXICON, padding_words=10)),
        "density",
    )
    assert densities == pytest.approx({0: 2.5 / 12, 1: 1e-5, 2: 0})


def test_fit_learns_words_stems_and_exceptions_without_overweighting_duplicates(spark):
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 5 == 0
        toxic_text = f"snark gruml{rng.choice('bcdfghjk')}{rng.choice('aeiou')}{rng.choice('mnprs')}"
        benign_text = "snark hunt" if doc_id % 50 == 1 else ""
        rows.append(
            (
                doc_id,
                f"{generate_prose(40, doc_id)} {toxic_text if is_toxic else benign_text} {generate_prose(20, doc_id + 1000)}",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    near_duplicates = [
        (doc_id, f"{generate_prose(300, 1, vocabulary=10**9)} bystander snark {doc_id}")
        for doc_id in range(400, 440)
    ]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    model = toxicity.fit_toxicity(
        documents(spark, rows + near_duplicates),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert {"snark", "gruml*"} <= set(
        model.lexicon.weights
    ) and "snark hunt" in model.lexicon.exceptions

    unseen_texts = [
        "5NARK, you grumlzzz",
        "a snark hunt, a snark hunt",
        "bystander " * 3,
        f"{generate_prose(900, 1)} snark snark",
    ]
    scores = index_by(
        "doc_id",
        toxicity.score_toxicity(documents(spark, enumerate(unseen_texts)), model),
        "score",
    )
    assert [scores[doc_id] >= 0.7 for doc_id in range(4)] == [True, False, False, False]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs_df = documents(spark, [(1, "a b"), (2, None), (3, "c")])
    model = toxicity.fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row.score for row in toxicity.score_toxicity(docs_df, model).collect()
    ] == pytest.approx([score] * 3)
