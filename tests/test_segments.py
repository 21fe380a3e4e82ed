"""Test that segments match those of a global sort while only a small subset of rows is sorted."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import timeline
from cardwatch.operators.slices import MIN_ROWS_SETTING
from cardwatch.sources.segments import in_segments

TIME_COLUMN_CASES = {
    "spread": ("bigint", range(-500, 500)),
    "one instant": ("bigint", [7]),
    "nulls and extremes": (
        "bigint",
        [None, -(2**63), 1 - 2**63, 0, 2**63 - 2, 2**63 - 1],
    ),
    "text": ("string", [None, "", "10", "9", "a"]),
}


@pytest.mark.parametrize(
    ("times", "first", "slice_rows"),
    [
        *((name, None, 1000) for name in TIME_COLUMN_CASES),
        ("spread", range(101, 130), 1000),
        ("one instant", range(101, 130), 20),
    ],
)
def test_segments_match_global_sort_with_ties_and_duplicates(
    spark, configure, times, first, slice_rows
):
    configure(MIN_ROWS_SETTING, slice_rows)
    rng, (data_type, values) = random.Random(4), TIME_COLUMN_CASES[times]
    rows = [
        (rng.choice(values), rng.randrange(20), rng.choice([None, "a", "b"]))
        for _ in range(200)
    ]
    df = spark.createDataFrame(rows * 2, f"time {data_type}, seq bigint, note string")
    sorted_rows = df.orderBy("time", "seq", F.xxhash64(*df.columns)).collect()
    segments = list(in_segments(df, ["time", "seq"], 133, first))
    assert [index for row_range, _ in segments for index in row_range] == list(
        range(first.start if first else 0, 400)
    )
    for row_range, segment_df in segments:
        assert Counter(segment_df.collect()) == Counter(
            sorted_rows[row_range.start : row_range.stop]
        )


def test_empty_input_yields_one_empty_segment(spark):
    assert [
        (row_range, df.count())
        for row_range, df in in_segments(spark.range(0), ["id"], 5)
    ] == [(range(0), 0)]


def test_only_rows_near_segment_boundaries_are_sorted(spark, monkeypatch):
    original_scan = timeline.scan
    sorted_row_counts = []

    def scan_spy(df, *args, **measures):
        sorted_row_counts.append(df.count())
        return original_scan(df, *args, **measures)

    monkeypatch.setattr(timeline, "scan", scan_spy)
    for row_range, segment_df in in_segments(
        spark.range(20_000).repartition(4), ["id"], 7001
    ):
        assert sorted(row.id for row in segment_df.collect()) == list(row_range)
    assert sum(sorted_row_counts) < 1000


def test_shuffled_input_does_not_write_one_file_per_task_and_segment(spark):
    for row_range, segment_df in in_segments(
        spark.range(12_000).repartition(16), ["id"], 1000
    ):
        assert sorted(row.id for row in segment_df.collect()) == list(row_range)
        assert len(segment_df.inputFiles()) <= 3
