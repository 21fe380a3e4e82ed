"""End-to-end CLI tests that chain commands into typical operational workflows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from cardwatch import cli
from cardwatch.config import FREQUENT, HIGH_VALUE
from cardwatch.operators import cooldown, habits, messages, rules
from cardwatch.plans.catalog import JOBS
from cardwatch.sources.relational import RelationalStore, build_embedded_url
from cardwatch.sources.tables import read_store, read_table
from cardwatch.sources.topics import FolderTopic
from cardwatch.sources.versioned import VersionedTable
from tests import brute_force
from tests.builders import (
    FileStreamInput,
    make_arrow_table,
    as_message,
    logged,
    make_message,
    make_edge_case_payments,
    make_payment,
)
from tests.support import index_by, collect_rows

EXPECTED_REPORT = "all: tp=1 fp=1 tn=4 fn=1 precision=0.5000 recall=0.5000 f1=0.5000 fpr=0.2000 fnr=0.5000"


@pytest.fixture
def cardwatch(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to the test's temp directory and returns the captured output."""
    rows = [
        make_payment(seq, seq, anomaly=None if seq else FREQUENT) for seq in range(6)
    ]
    rows.append(
        make_payment(
            6, 6, card_id="other", transaction_value=5000.0, anomaly=HIGH_VALUE
        )
    )
    (tmp_path / "payments").mkdir()
    pq.write_table(
        make_arrow_table("card_transactions", rows),
        tmp_path / "payments" / "rows.parquet",
    )

    def run_cli(command_line: str, status: int = 0) -> str:
        assert (
            cli.main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()])
            == status
        )
        return "".join(capsys.readouterr())

    return run_cli


def test_end_to_end_pipeline_with_both_stores(spark, tmp_path, cardwatch):
    cardwatch("publish --input @payments --topic @raw")
    cardwatch("detect --source @raw --sink @scored --checkpoint @detector")
    cardwatch(
        "store --source @scored --store @store --checkpoint @writer --batch-size 10 --attempts 1"
    )
    assert cardwatch("report --store @store").splitlines() == [
        EXPECTED_REPORT,
        "high_value: cases=1 detected=1 recall=1.0000",
        "frequent_transaction: cases=1 detected=0 recall=0.0000",
    ]
    url = build_embedded_url(spark, str(tmp_path))
    cardwatch(
        f"store-sql --source @scored --url {url} --table scored --checkpoint @sql-writer --attempts 1"
    )
    assert RelationalStore(spark, url, "scored").read().count() == 7
    assert EXPECTED_REPORT in cardwatch(
        "experiment --source @raw --folder @experiment --attempts 1"
    )


@pytest.mark.parametrize("batch_size", [40, 61, 1000])
def test_results_are_independent_of_batch_size_with_interleaved_files(
    spark, tmp_path, cardwatch, batch_size
):
    rows = [
        row | {"seq": offset} for offset, row in enumerate(make_edge_case_payments(120))
    ]
    stream_input = FileStreamInput(spark, tmp_path / "raw", "transaction_messages")
    url = build_embedded_url(spark, str(tmp_path))
    for start in range(3):
        stream_input.put(map(as_message, rows[start::3]))
    expected_rules = brute_force.evaluate_rules_by_seq(rows)
    batch_option = f"--batch-size {batch_size}"

    cardwatch(
        f"detect --source @raw --sink @scored --feed @feed --checkpoint @detector {batch_option}"
    )
    scored_df = FolderTopic(str(tmp_path / "scored")).read(spark)
    assert (
        index_by(
            "msg_offset", messages.decode_trusted_scored(scored_df), "detected_types"
        )
        == expected_rules
    )
    assert set(
        index_by("msg_offset", VersionedTable(spark, str(tmp_path / "feed")).read())
    ) == set(filter(expected_rules.get, expected_rules))

    scored_df.repartition(3).write.parquet(str(tmp_path / "mixed"))
    cardwatch(
        f"store --source @mixed --store @store --checkpoint @writer --attempts 1 {batch_option}"
    )
    cardwatch(
        f"store-sql --source @mixed --url {url} --export @sql --checkpoint @sql-writer --attempts 1 {batch_option}"
    )
    cardwatch(
        f"experiment --source @raw --folder @experiment --attempts 1 {batch_option}"
    )
    latest_by_id = {
        row["transaction_id"]: (row["user_id"], bool(expected_rules[row["seq"]]))
        for row in rows
        if row["transaction_id"]
    }
    store_dfs = [
        read_store(spark, str(tmp_path / name))
        for name in ("store", "experiment/store")
    ]
    for store_df in (*store_dfs, VersionedTable(spark, str(tmp_path / "sql")).read()):
        assert {
            row.transaction_id: (row.user_id, row.anomaly) for row in store_df.collect()
        } == latest_by_id


def test_inject_output_is_a_valid_transaction_archive(spark, tmp_path, cardwatch):
    cardwatch(
        "inject --input @payments --output @planted --jump-rate 0.2 --burst-rate 0.8"
    )
    injected_df = read_table(spark, str(tmp_path / "planted"), "card_transactions")
    rows = collect_rows(injected_df.orderBy("arrival_ts_ms", "seq"))
    expected_rules = brute_force.evaluate_rules_by_seq(rows)
    detected_df = rules.detect(rules.with_key_and_clock(injected_df))
    assert (
        len(expected_rules) == len(rows) > 20
        and index_by("seq", detected_df, "detected_types") == expected_rules
    )
    alerts = [
        (row["card_id"], rule, row["arrival_ts_ms"], row["seq"])
        for row in rows
        for rule in expected_rules[row["seq"]]
    ]
    cooldown_rows = cooldown.apply_cooldown(rules.alerts(detected_df)).collect()
    assert {
        (row.seq, row.rule): row.covered_by for row in cooldown_rows
    } == brute_force.covering(alerts)
    # All payments belong to one user and occur within one second.
    expected_counts = {
        row["seq"]: count for count, row in enumerate(rows, 1) if count >= 6
    }
    assert (
        index_by("seq", habits.find_user_velocity_alerts(injected_df), "user_count")
        == expected_counts
    )


def test_repair_and_correction_of_dropped_messages_are_idempotent(
    spark, tmp_path, cardwatch
):
    wrapped_message = make_message(
        1, f"[{as_message(make_payment(1, 1))['msg_value']}]"
    )
    FileStreamInput(spark, tmp_path / "raw", "transaction_messages").put(
        [wrapped_message, make_message(2, "made-up junk")]
    )
    cardwatch("quarantine --source @raw --output @dropped --checkpoint @quarantine")
    for _ in range(2):
        cardwatch("repair --input @dropped --output @repaired")
        cardwatch("correct --source @raw --output @corrections")
    assert index_by(
        "msg_offset",
        FolderTopic(str(tmp_path / "repaired/input")).read(spark),
        "msg_key",
    ) == {1: "card"}
    assert index_by(
        "msg_offset", FolderTopic(str(tmp_path / "corrections")).read(spark), "msg_key"
    ) == {1: None}
    remaining_df = VersionedTable(spark, str(tmp_path / "repaired/remaining")).read()
    assert index_by("msg_value", remaining_df, "reason") == {
        "made-up junk": "invalid_json"
    }


def test_score_detects_injected_anomalies_and_overwrites_output_on_rerun(
    spark, tmp_path, cardwatch
):
    scored_table = VersionedTable(spark, str(tmp_path / "scored"))
    cardwatch(
        "inject --input @payments --output @planted --seed 1 --jump-rate 1 --burst-rate 0 --high-value-rate 0"
    )
    cardwatch("score --input @planted --output @scored")
    assert scored_table.read().filter("anomaly").count() > 1
    cardwatch(
        "score --input @planted --output @scored --freq-threshold 0 --loc-distance-km -1"
    )
    # A location jump was injected for each of the five unlabelled payments. Only the spending limit rule is still enabled.
    assert (
        scored_table.read().count(),
        scored_table.read().filter("anomaly").count(),
    ) == (7 + 5, 1)


def test_store_maintenance_and_query_commands(spark, tmp_path, cardwatch):
    log_rows = [
        logged(1, 1, "wrongly flagged", anomaly=True),
        logged(2, 1, "elsewhere", card_id="other", producer_ts_ms=9),
    ]
    pq.write_table(
        make_arrow_table("scored_transactions", log_rows), tmp_path / "log.parquet"
    )
    cardwatch("merge --input @log.parquet --store @store --keep-rule-details")
    assert "wrongly flagged" in cardwatch("rescore --store @store")
    cardwatch("compact --store @store")
    cardwatch("keep-versions --input @log.parquet --history @versions")
    assert [
        "elsewhere" in cardwatch(f"as-of --history @versions --time-ms {time_ms}")
        for time_ms in (999, 1000)
    ] == [0, 1]
    assert "elsewhere" in cardwatch("history --store @store --card other")
    cardwatch("between --store @store --start-ms 0 --end-ms 9 --output @range")
    range_df = VersionedTable(spark, str(tmp_path / "range")).read()
    assert (
        index_by("transaction_id", range_df, "anomaly") == {"wrongly flagged": False}
        and "detected_types" in range_df.columns
    )


@pytest.mark.parametrize(
    "command",
    [
        "stream deduplicate",
        "stream event-time",
        "alert-feed --feed @feed",
        "check-registry {cards}",
    ],
)
def test_streaming_jobs_on_typed_rows(spark, tmp_path, odd_dir, cardwatch, command):
    command_line = command.format(cards=f"--cards {odd_dir}/cards.parquet")
    cardwatch(
        f"{command_line} --input @payments --output @output --checkpoint @progress"
    )
    assert (
        spark.read.parquet(str(tmp_path / "output"), recursiveFileLookup=True).count()
        == 7
    )


def test_warm_started_detector_and_quarantine_consume_same_topic(
    spark, tmp_path, cardwatch
):
    FileStreamInput(spark, tmp_path / "raw", "transaction_messages").put(
        [as_message(make_payment(7, 7)), make_message(8, "made-up junk")]
    )
    cardwatch("snapshot --input @payments --output @cards")
    cardwatch(
        "detect --source @raw --sink @scored --checkpoint @detector --snapshot @cards"
    )
    cardwatch("quarantine --source @raw --output @dropped --checkpoint @quarantine")
    assert (
        FREQUENT
        in index_by(
            "msg_offset",
            VersionedTable(spark, str(tmp_path / "scored")).read(),
            "msg_value",
        )[7]
    )
    assert index_by(
        "msg_offset", spark.read.parquet(str(tmp_path / "dropped")), "reason"
    ) == {8: "invalid_json"}


def test_empty_store_fails_with_clear_message(tmp_path, cardwatch):
    (tmp_path / "store").mkdir()
    assert "holds no transactions" in cardwatch("report --store @store", status=1)


def test_rejects_invalid_store_path_without_modifying_it(tmp_path, cardwatch):
    assert "there is no store" in cardwatch("compact --store @mistyped", status=1)
    assert "plain Parquet" in cardwatch(
        "merge --input @payments --store @payments", status=1
    )
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "payments",
        "rows.parquet",
    ]


def test_catalog_jobs_are_listed_and_run_by_name(data_dir, cardwatch):
    assert len(cardwatch("jobs").splitlines()) == len(JOBS)
    assert "location_change" in cardwatch(f"run recall_by_type --data {data_dir}")
