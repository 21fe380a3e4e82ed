"""Test that sliced windows match unsliced windows and distribute hot keys across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import timeline
from cardwatch.operators.joins import (
    MAX_BROADCAST_KEYS,
    join_salted,
    join_skewed,
    prefilter_by_batch_keys,
)
from cardwatch.operators.slices import MIN_ROWS_SETTING, Slices
from tests.support import assert_same_rows, index_by, get_query_plan

SCHEMA = "key string, time bigint, seq bigint, value bigint"
ORDER = ["time", "seq"]


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None, None, "", "cold"]
    values = [None] * 6 + list(range(-3, 9))
    generated_rows = [
        {
            "key": rng.choice(keys),
            "time": rng.randrange(-20, 40),
            "seq": seq,
            "value": rng.choice(values),
        }
        for seq in range(400)
    ]
    return sorted(generated_rows, key=lambda row: (row["time"], row["seq"]))


def get_preceding_and_following(
    rows: list[dict], row: dict
) -> tuple[list[dict], list[dict]]:
    partition_rows = [other for other in rows if other["key"] == row["key"]]
    return (
        partition_rows[: partition_rows.index(row)],
        partition_rows[partition_rows.index(row) + 1 :],
    )


def get_non_null_values(rows: list[dict]) -> list[int]:
    return [row["value"] for row in rows if row["value"] is not None]


def test_scan_matches_brute_force(spark, rows, slicing):
    value = F.col("value")
    result_df = timeline.scan(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        ORDER,
        previous=timeline.previous(value),
        upcoming=timeline.upcoming(value),
        total=timeline.running_sum(value),
        rest=timeline.running_sum(value, inclusive=False).reversed(),
        peak=timeline.running_max(value, inclusive=False),
        number=timeline.row_number(),
    )

    def build_expected_row(row: dict) -> dict:
        preceding, following = get_preceding_and_following(rows, row)
        frame = [*preceding, row]
        return row | {
            "previous": [None, *get_non_null_values(preceding)][-1],
            "upcoming": [*get_non_null_values(following), None][0],
            "total": (
                sum(get_non_null_values(frame)) if get_non_null_values(frame) else None
            ),
            "rest": (
                sum(get_non_null_values(following))
                if get_non_null_values(following)
                else None
            ),
            "peak": max(get_non_null_values(preceding), default=None),
            "number": len(frame),
        }

    assert_same_rows(result_df, map(build_expected_row, rows))


@pytest.mark.parametrize("offsets", [(0, 1), (2, 30)])
def test_lags_cross_slice_boundaries(spark, rows, slicing, offsets):
    lags = {f"lag{offset}": timeline.Lag(F.col("value"), offset) for offset in offsets}
    previous_rare_seq = timeline.previous(F.when(F.col("value") == 8, F.col("seq")))
    result_df = timeline.scan(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        ORDER,
        rare=previous_rare_seq,
        **lags,
    )

    def build_expected_row(row: dict) -> dict:
        preceding = get_preceding_and_following(rows, row)[0]
        lag_values = [other["value"] for other in reversed([*preceding, row])] + [
            None
        ] * max(offsets)
        last_rare_seq = [
            None,
            *(other["seq"] for other in preceding if other["value"] == 8),
        ][-1]
        return (
            row
            | {"rare": last_rare_seq}
            | {f"lag{offset}": lag_values[offset] for offset in offsets}
        )

    assert_same_rows(result_df, map(build_expected_row, rows))


def test_scan_rejects_lags_combined_with_running_sum(spark):
    with pytest.raises(ValueError, match="lags"):
        timeline.scan(
            spark.range(1),
            [],
            ["id"],
            lag=timeline.Lag(F.col("id"), 1),
            number=timeline.row_number(),
        )


@pytest.mark.parametrize("width", [0, 7, 1000])
def test_sliding_window_matches_brute_force(spark, rows, slicing, width):
    result_df = timeline.scan_sliding_window(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        ORDER,
        width,
        size=timeline.window_count(),
        total=timeline.window_sum(F.coalesce("value", F.lit(0))),
        oldest=timeline.window_first(F.col("seq")),
    )

    def build_expected_row(row: dict) -> dict:
        frame = [
            other
            for other in [*get_preceding_and_following(rows, row)[0], row]
            if other["time"] >= row["time"] - width
        ]
        return row | {
            "size": len(frame),
            "total": sum(get_non_null_values(frame)),
            "oldest": frame[0]["seq"],
        }

    assert_same_rows(result_df, map(build_expected_row, rows))


def test_key_stats_push_down_hot_key_filter_without_changing_results(
    spark, rows, configure, tmp_path
):
    configure(MIN_ROWS_SETTING, 50)
    spark.createDataFrame(rows, SCHEMA).withColumn(
        "busy", F.isnull("key")
    ).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    key_stats = timeline.KeyStats(len(rows), F.col("busy"))
    result_df = timeline.scan_sliding_window(
        df, ["key"], ORDER, 7, key_stats, size=timeline.window_count()
    )
    assert "EqualTo(busy,true)" in get_query_plan(result_df)
    assert_same_rows(
        result_df,
        timeline.scan_sliding_window(
            df, ["key"], ORDER, 7, size=timeline.window_count()
        ),
    )


def test_scan_without_partition_keys_uses_global_window(spark, slicing):
    result_df = timeline.scan(
        spark.range(200), [], ["id"], total=timeline.running_sum(F.col("id"))
    )
    assert index_by("id", result_df, "total") == {
        row_id: sum(range(row_id + 1)) for row_id in range(200)
    }


def test_hot_key_is_split_even_with_identical_timestamps(spark, configure):
    configure(MIN_ROWS_SETTING, 1000)
    key = F.when(F.col("id") < 30_000, -1).otherwise(F.col("id"))
    df = spark.range(90_000).select(
        key.alias("key"), F.lit(0).alias("time"), F.col("id").alias("seq")
    )
    slice_sizes_df = (
        Slices(df, ["key"], ORDER).label(df, "lane").groupBy("lane").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 3000


def test_skew_join_with_aggregate_splits_hot_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(20_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(50))
    )
    means_df = df.groupBy("key").agg(F.avg("id").alias("mean"))
    max_deviation_df = (
        join_skewed(df, means_df, ["key"])
        .groupBy("key")
        .agg(F.max(F.col("id") - F.col("mean")))
    )
    assert len(max_deviation_df.collect()) == 51
    assert "skew=true" in get_query_plan(max_deviation_df)


def test_salted_join_distributes_hot_and_null_keys_without_aqe(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 30)
    df = spark.range(30_000).withColumn(
        "key", F.expr("case id % 3 when 0 then 0 when 1 then id end")
    )
    lookup_df = spark.range(15_000).select(
        F.col("id").alias("key"), (2 * F.col("id")).alias("double")
    )
    joined_df = join_salted(df, lookup_df, ["key"], "left")
    assert sorted(joined_df.collect(), key=repr) == sorted(
        df.join(lookup_df, "key", "left").collect(), key=repr
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3000
    )


@pytest.mark.parametrize(
    ("batch_rows", "broadcasts"), [(3, True), (MAX_BROADCAST_KEYS + 1, False)]
)
def test_prefilter_broadcasts_keys_only_for_small_batches(
    spark, configure, batch_rows, broadcasts
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    filtered_df = prefilter_by_batch_keys(
        spark.range(100), spark.range(3), ["id"], batch_rows
    )
    assert ("Broadcast" in get_query_plan(filtered_df)) == broadcasts
    assert set(index_by("id", filtered_df)) == {0, 1, 2}
