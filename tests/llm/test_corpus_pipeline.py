from __future__ import annotations

from collections import Counter

import corpus_pipeline
from cardwatch.llm import jobs
from cardwatch.sources.folders import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMN_NAMES,
    replace_random_words,
    generate_prose,
    write_tables,
)
from tests.support import index_by, collect_rows


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = {doc_id: generate_prose(80, doc_id + 100) for doc_id in range(60)}
    # Inject synthetic low-quality documents, duplicates and a benchmark leak. A duplicate split into short lines
    # passes line deduplication but keeps its SimHash fingerprint.
    low_quality = {
        doc_id: generate_prose(80, doc_id).upper().replace(" ", "?! ")
        for doc_id in range(60, 80)
    }
    duplicates = {
        80: clean[0],
        81: replace_random_words(clean[1], 1, 0),
        82: f"{clean[2]}\n{generate_prose(40, 82)}",
    }
    injected = {
        **low_quality,
        **duplicates,
        83: clean[3].replace(". ", ".\n"),
        84: f"{generate_prose(72, 84)} {generate_prose(30, 3)}",
    }
    rows = [
        (doc_id, text, "ab"[doc_id % 2]) for doc_id, text in (clean | injected).items()
    ]
    write_tables(
        spark,
        tmp_path,
        rows,
        labels=[(doc_id, int(doc_id in clean), 0) for doc_id in range(80)],
    )

    docs = jobs.load(spark, str(tmp_path), "documents")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        removed_ids[name] = set(index_by("doc_id", input_docs)) - set(
            index_by("doc_id", docs)
        )
        assert docs.dtypes == input_docs.dtypes
    assert removed_ids == {
        "quality": set(low_quality),
        "line_dedup": {80, 81},
        "near_dedup": {83},
        "decontamination": {84},
    }
    assert index_by("doc_id", docs, "text") == clean | {82: generate_prose(40, 82)}
    assert index_by("doc_id", docs, "n_chars")[82] == len(generate_prose(40, 82))

    word_counts = Counter()
    for row in corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect():
        word_counts[row.source] += len(row.text.split())
    assert (
        abs(word_counts["a"] - 4840 * 5 / 7) <= 40
        and abs(word_counts["b"] - 4840 * 2 / 7) <= 40
    )


def test_pipeline_handles_edge_case_rows_and_preserves_extra_columns(spark, tmp_path):
    write_tables(
        spark, tmp_path, [(doc_id, text, None) for doc_id, text, *_ in EDGE_CASE_ROWS]
    )
    rows = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    # The pipeline drops the three null or blank texts, one row of each duplicate pair, and the contaminated document.
    assert Counter(row["doc_id"] for row in rows) == Counter(
        [3, 4, 5, 6, 7, 8, 20, None, 21, 21, 22, -(2**63)]
    )
    assert all(
        row[name] == [(name, 1)] for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.isEmpty() and mixed_df.columns == [
        *jobs.load(spark, str(tmp_path), "documents").columns,
        "copy_no",
    ]
