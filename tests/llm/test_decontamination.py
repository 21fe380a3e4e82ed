from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_contamination,
)
from cardwatch.llm.suffix_array import SuffixArray
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import index_by

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(
    text: str | None, items: list[tuple], window_words: int
) -> tuple:
    """Compute overlap statistics by comparing every suffix of the text with every suffix of every benchmark item."""
    words = tokenize_words(text)
    matched_positions = set()
    item_ids = set()
    longest_match = 0
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        for start in range(len(words)):
            for offset in range(len(item_words)):
                length = len(os.path.commonprefix([words[start:], item_words[offset:]]))
                if length >= min(window_words, len(item_words)):
                    matched_positions.update(range(start, start + length))
                    item_ids.add(item_id)
                    longest_match = max(longest_match, length)
    return len(words), len(matched_positions), sorted(item_ids - {None}), longest_match


@given(st.lists(st.integers(0, 2), max_size=80))
@settings(deadline=None)
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize(
    "config",
    [DecontaminationConfig(), DecontaminationConfig(window_words=6, block_bytes=500)],
)
def test_contamination_matches_brute_force(spark, config):
    rng = random.Random(1)

    def generate_repetitive_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [
        (item_id, generate_repetitive_text(size))
        for item_id, size in enumerate([9, 10, 11, 25, 40, 7], 8)
    ]
    items += [
        (1, "a " * 30),
        (2, "two"),
        (2, "äö"),
        (None, "nul"),
        (3, None),
        (4, "?!"),
        items[0],
        (5, items[0][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 50,
        *(generate_repetitive_text(rng.randrange(60)) for _ in range(60)),
        *(text for _, text in items),
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        config,
    )
    expected = [
        (doc_id, *brute_force_overlap(text, items, config.window_words))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(row[:5] for row in result_df.collect()) == expected


def test_finds_match_in_long_document_but_not_across_documents(spark):
    item_words = [f"w{i}" for i in range(30)]
    texts = [
        f"{generate_prose(400_000, 1)} {' '.join(item_words[5:25])} end",
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
    ]
    docs = documents(spark, enumerate(texts), partitions=1)
    benchmark_df = spark.createDataFrame(
        [("named", " ".join(item_words))], "item_id string, text string"
    )
    matches = index_by("doc_id", find_contamination(docs, benchmark_df), "matches")
    assert matches == {
        0: [{"start": 400_000, "length": 20, "item_id": "named"}],
        1: [],
        2: [],
    }
    clean_df = drop_contaminated(
        docs, benchmark_df, DecontaminationConfig(block_bytes=100)
    )
    assert set(index_by("doc_id", clean_df)) == {1, 2}


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, [(1, "some words")]),
        spark.createDataFrame([], BENCHMARK_SCHEMA),
    )
    assert list(map(tuple, result_df.collect())) == [(1, 2, 0, [], 0, [])]
