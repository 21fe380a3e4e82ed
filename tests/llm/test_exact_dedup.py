from __future__ import annotations

import hashlib

import pytest

from cardwatch.llm import exact_dedup
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import get_query_plan


def collect_chunks(spark, texts) -> list[list[str]]:
    chunked_df = exact_dedup.with_chunks(documents(spark, enumerate(texts)))
    return [row.chunks for row in chunked_df.orderBy("doc").collect()]


@pytest.mark.parametrize("id_bytes", [1, exact_dedup.ID_BYTES])
def test_duplicate_groups_match_brute_force_despite_hash_collisions(spark, id_bytes):
    long_text = generate_prose(30_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        long_text + " ",
        long_text.replace(".", "!", 1),
        "a.b.",
        "b.a.",
    ]
    texts += [f"text {i}" for i in range(300)] + ["hot"] * 300
    groups_df = exact_dedup.find_exact_duplicate_groups(
        documents(spark, enumerate(texts)), id_bytes
    )
    expected = []
    for doc_id, text in enumerate(texts):
        group = [
            candidate_id
            for candidate_id, candidate in enumerate(texts)
            if (candidate or "") == (text or "")
        ]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, max(group), len(group), doc_id == max(group), digest))
    assert sorted(map(tuple, groups_df.collect())) == expected


def test_chunks_reconstruct_text_and_respect_max_size(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(5000, 2),
        "y" * 200_000,
        "." * 1000,
        "\U0001f600" * 1000,
    ]
    chunked_texts = collect_chunks(spark, texts)
    assert ["".join(chunks) for chunks in chunked_texts] == [
        text or "" for text in texts
    ]
    assert max(len(chunk) for chunks in chunked_texts for chunk in chunks) <= 128 * 256


def test_insertion_changes_only_adjacent_chunks(spark):
    text = generate_prose(10_000, 3)
    before, after = collect_chunks(
        spark, [text, text[:3000] + " inserted. words " + text[3000:]]
    )
    assert len(before) > 30 and len(set(before) - set(after)) <= 2


def test_texts_differing_only_in_invalid_utf8_are_not_duplicates(spark):
    raw_df = spark.createDataFrame(
        [(1, b"a\xff"), (2, b"a\xfe"), (3, b"a\xff")], "doc_id bigint, text binary"
    )
    groups_df = exact_dedup.find_exact_duplicate_groups(
        raw_df.withColumn("text", raw_df["text"].cast("string"))
    )
    assert {row.doc_id: row.keep_id for row in groups_df.collect()} == {
        1: 3,
        2: 2,
        3: 3,
    }


def test_deduplicates_identical_rows_and_rows_with_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c")]
    deduped_df = exact_dedup.drop_exact_duplicates(documents(spark, rows))
    assert sorted((row.text, row.doc_id) for row in deduped_df.collect()) == [
        ("a", 1),
        ("b", None),
        ("c", 1),
    ]


def test_plan_chunks_each_text_once_without_python_udfs(spark, data_dir):
    plan = get_query_plan(
        exact_dedup.distinct_chunks(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert plan.count("regexp_extract_all") == 1 and "Python" not in plan
