"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import rules
from cardwatch.operators.slices import MIN_ROWS_SETTING
from cardwatch.plans import inputs
from cardwatch.plans.catalog import JOBS
from cardwatch.sources.tables import stream_table
from cardwatch.streaming import screening
from cardwatch.streaming.queries import Run
from tests.support import get_query_plan


def get_scanned_columns(plan: str) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return {column.partition("#")[0] for scan in scans for column in scan.split(",")}


@pytest.mark.parametrize(
    ("name", "shuffles", "columns"),
    [
        ("read_scored", 0, {"msg_offset", "msg_value"}),
        ("accuracy_report", 1, {"ground_truth_anomaly", "anomaly"}),
        ("rule_frequent", 1, {"seq", "arrival_ts_ms", "card_id"}),
        ("rule_location_change", 1, {"seq", "arrival_ts_ms", "card_id", "location"}),
        ("heavy_hitter_cards", 1, {"arrival_ts_ms", "card_id"}),
        ("throughput_panel", 2, {"metric", "labels", "ts_ms", "value"}),
    ],
)
def test_jobs_prune_columns_and_avoid_extra_shuffles(
    spark, data_dir, name, shuffles, columns
):
    plan = get_query_plan(JOBS[name](spark, data_dir))
    assert (plan.count("Exchange"), get_scanned_columns(plan)) == (shuffles, columns)
    assert "Python" not in plan


def test_json_is_parsed_once_per_decoding_path(spark, data_dir):
    plan = get_query_plan(JOBS["read_scored"](spark, data_dir))
    assert (plan.count("from_json"), plan.count("parseJson")) == (1, 1)


@pytest.mark.parametrize(
    ("name", "column"), [("throughput_panel", "metric"), ("alert_cases", "anomaly")]
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, name, column):
    assert re.search(
        rf"PushedFilters: \[[^\]]*(EqualTo|In)\({column}",
        get_query_plan(JOBS[name](spark, data_dir)),
    )


def test_top_alerted_users_applies_partial_window_group_limit(spark, data_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_query_plan(JOBS["top_alerted_users"](spark, data_dir)),
    )


def test_payments_are_shuffled_once_with_thousands_of_slices(
    spark, data_root, configure
):
    configure(MIN_ROWS_SETTING, 10)
    configure("spark.sql.shuffle.partitions", 4000)
    plan = get_query_plan(
        rules.score_transactions(inputs.archive(spark, str(data_root / "sf0.1")))
    )
    payments_plan, _, summaries_plan = plan.partition("BroadcastExchange")
    assert payments_plan.count("Exchange") == 1
    assert re.search("WindowGroupLimit.*Partial", summaries_plan)


def test_hot_key_triggers_skew_join_when_registry_is_not_broadcast(
    spark, data_dir, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    input_path = str(tmp_path / "inbox")
    output_path = str(tmp_path / "output")
    run = Run(str(tmp_path / "checkpoint"))
    inputs.archive(spark, data_dir).withColumn("card_id", F.lit("hot")).repartition(
        4
    ).write.parquet(input_path)
    stream_df = stream_table(spark, input_path, "card_transactions")
    query = screening.start_registry_checks(
        stream_df, inputs.cards(spark, data_dir), output_path, run
    )
    query.awaitTermination()
    assert "skew=true" in get_query_plan(query)
