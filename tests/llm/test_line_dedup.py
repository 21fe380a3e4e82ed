from __future__ import annotations

import functools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.llm import line_dedup, minhash
from cardwatch.llm.minhash import MinHashConfig
from cardwatch.operators.components import connected_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_random_words,
    generate_prose,
)
from tests.support import index_by

LINES_STRATEGY = st.lists(
    st.text("ab \x00é\U0010ffff", max_size=30), min_size=1, max_size=5
)


@functools.cache
def shingles(line: str) -> set[str]:
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


def similarity(one: str, other: str) -> float:
    return len(shingles(one) & shingles(other)) / len(shingles(one) | shingles(other))


def are_similar(one: str, other: str) -> bool:
    return similarity(one, other) >= 0.8


def to_binary_array(lines: list[str]) -> pa.Array:
    return pa.array(lines).cast(pa.binary())


@given(LINES_STRATEGY, LINES_STRATEGY)
@settings(deadline=None)
def test_jaccard_is_exact(left, right):
    expected = [
        [similarity(left_line, right_line) for right_line in right]
        for left_line in left
    ]
    assert (
        minhash.jaccard(to_binary_array(left), to_binary_array(right), 5).tolist()
        == expected
    )


def test_lsh_band_collision_rate_matches_theoretical_probability():
    originals = [generate_prose(30, seed, vocabulary=10**9) for seed in range(2000)]
    variants = [
        replace_random_words(line, 2, seed) for seed, line in enumerate(originals)
    ]
    config = MinHashConfig()
    collisions = minhash.compute_band_keys(
        to_binary_array(originals), config
    ) == minhash.compute_band_keys(to_binary_array(variants), config)
    similarities = list(map(similarity, originals, variants))
    assert collisions.mean() == pytest.approx(
        sum(value**config.rows_per_band for value in similarities) / 2000, rel=0.05
    )
    assert (
        collisions.any(axis=1)[[value >= 0.8 for value in similarities]].mean() >= 0.998
    )
    assert config.recall(config.threshold) > 0.999


def test_deduplicated_texts_match_brute_force(spark):
    rng = random.Random(3)
    line_pool = [
        replace_random_words(generate_prose(num_words, num_words), seed % 4, seed)
        for num_words in (8, 25, 60)
        for seed in range(40)
    ]
    line_pool += [
        "",
        "  ",
        "ab",
        "ab\r",
        "abc",
        generate_prose(30_000, 1),
        replace_random_words(generate_prose(30_000, 1), 50, 1),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=6)) for _ in range(60)),
        "\n".join(line_pool),
    ]
    lines = [
        line
        for text in texts
        for line in (text or "").split("\n")
        if line.encode().strip()
    ]
    roots = brute_force_components(list(dict.fromkeys(lines)), are_similar)
    seen = set()
    expected = {}
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line in (text or "").split("\n"):
            if line not in roots or roots[line] not in seen:
                retained_lines.append(line)
                seen.add(roots.get(line))
        expected[doc_id] = text and "\n".join(retained_lines)
    actual = index_by(
        "doc_id", line_dedup.dedup_lines(documents(spark, enumerate(texts)))
    )
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected
    assert sum(row["n_lines"] for row in actual.values()) == len(lines)
    assert sum(row["n_removed"] for row in actual.values()) == len(lines) - len(
        set(roots.values())
    )
    assert len(set(roots.values())) < len(roots) - 30


def test_links_similar_lines_in_large_buckets_with_dissimilar_representative(spark):
    prefixes = [
        f"{generate_prose(20, 0)} {generate_prose(8, seed, vocabulary=10**9)}"
        for seed in range(60)
    ]
    lines = list(
        dict.fromkeys(
            prefix + suffix for prefix in prefixes for suffix in ("", "!", " and so on")
        )
    )
    lines_df = spark.createDataFrame(
        [(node, line.encode()) for node, line in enumerate(lines)],
        "node long, value binary",
    )
    edges_df = line_dedup.link_similar_lines(
        lines_df, MinHashConfig(bands=4, rows_per_band=1), block_lines=16
    )
    expected = brute_force_components(
        range(len(lines)), lambda i, j: are_similar(lines[i], lines[j])
    )
    roots = index_by("node", connected_components(edges_df), "root")
    assert roots == {node: root for node, root in expected.items() if node != root}
    assert len(set(roots.values())) == len(prefixes)


def test_drops_documents_emptied_by_dedup_and_keeps_blank_documents(spark):
    rows = [
        (None, "first\nown"),
        (2, "first\n\n"),
        (1, "first\nfirst"),
        (1, "first\nfirst"),
        (3, None),
        (4, " "),
    ]
    actual = sorted(
        (
            row[:2]
            for row in line_dedup.drop_repeated_lines(documents(spark, rows)).collect()
        ),
        key=repr,
    )
    assert actual == [(1, "first"), (1, "first"), (3, None), (4, " "), (None, "own")]
