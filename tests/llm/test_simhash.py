from __future__ import annotations

import random
import re

import pytest
import xxhash

from cardwatch.llm import simhash
from cardwatch.llm.simhash import SimHashConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_random_words,
    generate_prose,
)
from tests.support import index_by


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_fingerprints_and_groups_match_brute_force(spark):
    originals = [generate_prose(1500, seed) for seed in range(4)]
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a b c " * 21_000, *originals]
    texts += [
        replace_random_words(text, num_edits, num_edits)
        for text in originals
        for num_edits in range(8)
    ]
    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    expected = brute_force_components(
        range(len(texts)),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2,
    )
    actual = index_by(
        "doc_id", simhash.find_near_duplicate_groups(documents(spark, enumerate(texts)))
    )
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in actual.items()
    } == dict(enumerate(fingerprints))
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in expected.items()
    )


@pytest.mark.parametrize(
    "config",
    [
        SimHashConfig(block_rows=8),
        SimHashConfig(max_distance=3),
        SimHashConfig(max_distance=5, segments=4),
    ],
)
def test_hamming_distance_search_matches_brute_force_with_large_buckets(spark, config):
    rng = random.Random(1)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for _ in range(500):
        bits = rng.sample(
            rng.choice([range(64), range(32), range(32, 64)]),
            rng.randint(1, config.max_distance + 2),
        )
        mutated = rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in bits)
        fingerprints.add((mutated + 2**63) % 2**64 - 2**63)
    expected = brute_force_components(
        sorted(fingerprints),
        lambda a, b: ((a ^ b) % 2**64).bit_count() <= config.max_distance,
    )
    roots_df = simhash.link_fingerprints(
        spark.createDataFrame([(value,) for value in fingerprints], "print bigint"),
        config,
    )
    assert index_by("node", roots_df, "root") == {
        node: root for node, root in expected.items() if node != root
    }


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_prose(200, 1)
    rows = [
        (None, text),
        (3, text.upper()),
        (3, text.upper()),
        (5, None),
        (6, ""),
        (None, "alone"),
    ]
    rows += [(doc_id, text) for doc_id in range(10, 400)]
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert sorted((row[:2] for row in deduped_df.collect()), key=repr) == [
        (3, text.upper()),
        (5, None),
        (None, "alone"),
    ]
