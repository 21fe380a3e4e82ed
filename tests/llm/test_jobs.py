"""Tests for the built-in jobs on sample, edge-case and empty tables."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest
import xxhash

from cardwatch.llm import jobs, jobs_sql
from cardwatch.llm.__main__ import main
from tests.llm.corpora import EDGE_CASE_ROWS, write_tables
from tests.support import assert_same_rows, index_by, collect_rows

REPORT_JOBS = [job for job in jobs.JOBS.values() if job is not jobs.warc_round_trip]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_duplicates, jobs_sql.EXACT_DUPLICATES),
        (jobs.benchmark_contamination, jobs_sql.CONTAMINATION_COUNTS),
        (jobs.source_mix, jobs_sql.MIX_TARGETS),
    ],
    ids=["duplicates", "contamination", "mix"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected = pa.table(connection.sql(sql))
    assert_same_rows(job(spark, data_dir).select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds", "least_f1"),
    [
        (jobs.quality_scores, "quality", 2, 4, 0.99),
        (jobs.toxicity_scores, "toxic", 1, 3, 0.9),
    ],
)
def test_classifiers_meet_min_f1_on_held_out_documents(
    spark, data_dir, job, label, fold, folds, least_f1
):
    rows = collect_rows(job(spark, data_dir))
    labels = index_by("doc_id", jobs.load(spark, data_dir, "labels"), label)
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    confusion = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= least_f1
    )


@pytest.mark.parametrize(
    ("job", "fold", "folds"),
    [(jobs.quality_scores, 2, 4), (jobs.toxicity_scores, 1, 3)],
)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, job, fold, folds):
    held_out_ids = [
        doc_id
        for doc_id in range(200)
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    ]
    rows = [
        (doc_id, f"{['even', 'odd'][doc_id % 2]} {doc_id}") for doc_id in range(200)
    ]
    write_tables(
        spark,
        tmp_path,
        rows,
        labels=[(doc_id, doc_id % 2, doc_id % 2) for doc_id in held_out_ids],
    )
    assert {row.score for row in job(spark, str(tmp_path)).collect()} == {0.5}


def test_language_model_trains_on_all_but_held_out_fold(spark, tmp_path):
    write_tables(
        spark, tmp_path, [(doc_id, f"Common own{doc_id}") for doc_id in range(100)]
    )
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(100)
    }
    num_train_tokens = 3 * (100 - sum(held_out.values()))
    rows = sorted(
        row[:5] for row in jobs.language_model_scores(spark, str(tmp_path)).collect()
    )
    assert rows == [
        (doc_id, is_held_out, 3, 3 - is_held_out, num_train_tokens)
        for doc_id, is_held_out in held_out.items()
    ]


def test_fingerprints_are_formatted_as_16_digit_unsigned_hex(spark, tmp_path):
    write_tables(spark, tmp_path, enumerate(["", *"abcdef"]))
    expected = [
        "0" * 16,
        *(xxhash.xxh64_hexdigest(letter.encode(), seed=42) for letter in "abcdef"),
    ]
    assert index_by(
        "doc_id", jobs.near_duplicates(spark, str(tmp_path)), "fingerprint"
    ) == dict(enumerate(expected))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "empty"])
def test_reports_have_one_valid_row_per_input_row(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows)
    with ThreadPoolExecutor(5) as pool:
        reports = list(
            pool.map(
                lambda job: job(spark.newSession(), str(tmp_path)).collect(),
                REPORT_JOBS,
            )
        )
    nullable_columns = {"doc_id", "keep_id", "component_id", "text", "source"}
    for job, report in zip(REPORT_JOBS, reports):
        assert Counter(row.doc_id for row in report) == Counter(
            row[0] for row in rows
        ), job
        values = [
            value
            for row in report
            for name, value in row.asDict().items()
            if name not in nullable_columns
        ]
        assert None not in values and all(
            math.isfinite(value) for value in values if isinstance(value, float)
        ), job


def test_cli_writes_job_output(spark, tmp_path):
    write_tables(spark, tmp_path, [(1, "Hello world")])
    main(
        ["token_counts", "--data", str(tmp_path), "--output", str(tmp_path / "counts")]
    )
    assert list(map(tuple, spark.read.parquet(str(tmp_path / "counts")).collect())) == [
        (1, 11, 2, False)
    ]
