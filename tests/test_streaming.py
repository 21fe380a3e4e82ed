"""Test that streaming output is unaffected by batch boundaries, restarts, crashes and retries."""

from __future__ import annotations

import json
import os
import signal
from dataclasses import replace
from pathlib import Path
from time import sleep
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardwatch.config import HOUR_MS, MINUTE_MS, STRICT_RULES
from cardwatch.operators import card_state, messages, panels, rules
from cardwatch.plans import streams
from cardwatch.schemas import ARRIVAL_ORDER, SCORED_COLUMNS
from cardwatch.sources import segments
from cardwatch.sources.tables import load
from cardwatch.sources.topics import FolderTopic
from cardwatch.sources.versioned import VersionedTable
from cardwatch.streaming import dashboards, detector, memory, screening, sessions
from cardwatch.streaming.experiment import Experiment
from cardwatch.streaming.queries import Retry, Run, run_until_stopped, stop_gracefully
from tests import brute_force
from tests.builders import (
    INF,
    NAN,
    FileStreamInput,
    as_message,
    cut,
    logged,
    make_message,
    make_edge_case_payments,
    make_payment,
    payments,
    place,
    make_stored_transaction,
)
from tests.support import assert_same_rows, index_by, collect_rows


@pytest.fixture
def run(tmp_path) -> Run:
    return Run(str(tmp_path / "checkpoint"))


@pytest.fixture
def output(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "output"))


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamInput:
    return FileStreamInput(spark, tmp_path / "inbox")


@pytest.fixture(autouse=True)
def condense_memory_often(monkeypatch):
    monkeypatch.setattr(memory, "MIN_LAYERS", 2)


@pytest.fixture
def crash_once(monkeypatch):
    """Patch a method to raise on its next call, either before or after the original runs."""

    def inject_failure(target: type, name: str, after: bool) -> None:
        original = getattr(target, name)

        def fail_once(*args, **kwargs):
            monkeypatch.setattr(target, name, original)
            if after:
                original(*args, **kwargs)
            raise OSError("made-up failure")

        monkeypatch.setattr(target, name, fail_once)

    return inject_failure


@pytest.fixture
def watch(monkeypatch):
    """Spy on a function, recording a summary of the DataFrame passed to each call."""

    def install_spy(target: object, name: str, summarize) -> list:
        original, summaries = getattr(target, name), []

        def spy(df, *args, **kwargs):
            summaries.append(summarize(df))
            return original(df, *args, **kwargs)

        monkeypatch.setattr(target, name, spy)
        return summaries

    return install_spy


def test_interleaved_files_yield_ordered_batches_across_restart_with_new_batch_size(
    inbox, run
):
    rows, batches = make_edge_case_payments(400), {}
    for start in range(3):
        inbox.put(rows[start::3])

    def record_batch(batch_df, batch_id) -> None:
        is_first_attempt = batch_id not in batches
        seqs = [row.seq for row in batch_df.orderBy(*ARRIVAL_ORDER).collect()]
        assert batches.setdefault(batch_id, seqs) == seqs
        if batch_id == 1 and is_first_attempt:
            raise OSError("made-up failure")

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        replace(run, batch_rows=100).each_batch(
            inbox.stream, ARRIVAL_ORDER, record_batch
        ).awaitTermination()
    replace(run, batch_rows=150).each_batch(
        inbox.stream, ARRIVAL_ORDER, record_batch
    ).awaitTermination()
    assert {batch_id: len(seqs) for batch_id, seqs in batches.items()} == {
        0: 100,
        1: 100,
        2: 150,
        3: 50,
    }
    assert sum(batches.values(), []) == [row["seq"] for row in rows]


def test_raw_topic_is_archived_unchanged(spark, odd_dir):
    assert_same_rows(
        streams.read_transactions(spark, odd_dir),
        load(spark, odd_dir, "transaction_messages"),
    )


def test_detector_stops_on_failure_and_resumes_without_loss_or_duplicates(
    spark, tmp_path, run, crash_once
):
    rows = make_edge_case_payments(300)
    topic = FolderTopic(str(tmp_path / "scored"))
    inbox = FileStreamInput(spark, tmp_path / "raw", "transaction_messages")
    first, second, third, fourth = cut([as_message(row) for row in rows], 4)

    def start_query(raw_df):
        return detector.start_detector(raw_df, topic, run)

    inbox.feed([first, [make_message(10**6, "{made up and broken")]], start_query)
    for batch, after in ((second, False), (third, True)):
        crash_once(FolderTopic, "send", after)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            inbox.feed([batch], start_query)
        start_query(inbox.stream).awaitTermination()
    inbox.feed([fourth], start_query)

    scored_df = messages.decode_trusted_scored(topic.read(spark))
    assert index_by(
        "msg_offset", scored_df, "detected_types"
    ) == brute_force.evaluate_rules_by_seq(rows)
    for message in topic.read(spark).collect():
        assert (
            message.msg_key is None
            and tuple(json.loads(message.msg_value)) == SCORED_COLUMNS
        )


def test_long_run_compacts_state_and_scores_correctly(spark, inbox, output, run):
    rows = make_edge_case_payments(300, seed=7)
    inbox.feed(
        [rows],
        lambda stream: detector.start_scoring(
            stream, output.path, replace(run, batch_rows=38)
        ),
    )
    assert index_by(
        "seq", output.read(), "detected_types"
    ) == brute_force.evaluate_rules_by_seq(rows)
    assert len(output.layers()) == 8
    assert len(os.listdir(f"{run.checkpoint}/memory/cards")) <= 2 * memory.MIN_LAYERS


def make_lagging_card_batches() -> list[list[dict]]:
    """Split a card's burst and location change around a batch of ten other cards' payments dated an hour later."""
    ahead_rows = [
        make_payment(seq, HOUR_MS + seq, card_id=f"other {seq}")
        for seq in range(10, 20)
    ]
    late_rows = [
        make_payment(5, 6000, location=place(0.0, 40.0)),
        make_payment(6, 10 * MINUTE_MS, location=None),
    ]
    return [[make_payment(seq, 1000 * seq) for seq in range(5)], ahead_rows, late_rows]


def deliver_batches(inbox, batches, start_query, run) -> None:
    """Feed three batches to the query, splitting the second into single-row micro-batches."""
    for rows, batch_rows in zip(batches, (None, 1, None)):
        inbox.feed(
            [rows],
            lambda stream: start_query(stream, replace(run, batch_rows=batch_rows)),
        )


@pytest.mark.parametrize(
    ("forget_after_ms", "fired"),
    [(None, ["frequent_transaction", "location_change"]), (1, [])],
)
def test_lagging_card_retains_history_unless_state_ttl_is_set(
    inbox, output, run, forget_after_ms, fired
):
    run = replace(run, forget_after_ms=forget_after_ms)
    deliver_batches(
        inbox,
        make_lagging_card_batches(),
        lambda stream, run: detector.start_scoring(stream, output.path, run),
        run,
    )
    assert len(output.layers()) == 12
    expected = brute_force.evaluate_rules_by_seq(
        sum(make_lagging_card_batches(), [])
    ) | {5: fired}
    assert index_by("seq", output.read(), "detected_types") == expected


def test_scoring_loads_only_history_within_lookback_window(inbox, output, run, watch):
    history_seqs = watch(
        rules,
        "detect",
        lambda df: sorted(row.seq for row in df.filter("not is_new").collect()),
    )
    hourly_rows = [make_payment(seq, seq * HOUR_MS, card_id=None) for seq in range(10)]
    boundary_row = make_payment(
        10, 9 * HOUR_MS + 15 * MINUTE_MS, card_id=None, location=place(0.0, 40.0)
    )
    out_of_order_row = make_payment(
        11, 7 * HOUR_MS + 1, card_id=None, location=place(0.0, 40.0)
    )
    batches = [
        hourly_rows,
        [boundary_row],
        [out_of_order_row],
        [make_payment(12, -(2**63))],
    ]
    inbox.feed(batches, lambda stream: detector.start_scoring(stream, output.path, run))
    assert history_seqs == [[], [9], [7, 8, 9, 10], []]
    assert set(index_by("seq", output.read().filter("anomaly"))) == {10, 11}


def test_evidence_includes_previous_location_outside_lookback_window(
    inbox, output, run
):
    batches = [[make_payment(0, 0)], [make_payment(1, HOUR_MS)]]
    inbox.feed(
        batches,
        lambda stream: detector.start_scoring(stream, output.path, run, evidence=True),
    )
    assert index_by("seq", output.read(), "gap_ms") == {0: None, 1: HOUR_MS}


def test_lagging_card_retains_session_state(inbox, output, run):
    deliver_batches(
        inbox,
        make_lagging_card_batches(),
        lambda stream, run: sessions.start_burst_sessions(stream, output.path, run),
        run,
    )
    assert list(map(tuple, output.read().collect())) == [("card", 0, 6000, 6, 60.0)]


def test_state_lookup_prunes_buckets_by_batch_keys(spark, run, monkeypatch):
    def read_ids(file: str) -> list[int]:
        return pq.ParquetFile(urlparse(file).path).read()["id"].to_pylist()

    monkeypatch.setattr(memory, "BUCKET_BYTES", 1000)
    state_store = memory.KeyedStateStore(
        spark, run, "ids", "id bigint", ["id"], lambda df: df.distinct()
    )
    for batch_id in range(3):
        with state_store.extended(
            spark.range(1000 * batch_id, 1000 * batch_id + 1000), batch_id
        ):
            pass
    batch_df = spark.range(5, 3000, 2000)
    unrelated_files = [
        file
        for file in state_store.read().inputFiles()
        if not {5, 2005} & set(read_ids(file))
    ]
    for file in unrelated_files:
        # Corrupt the file so that any attempt to read it fails.
        Path(urlparse(file).path).write_text("unreadable")
    with state_store.recall(batch_df, 3) as state:
        assert len(unrelated_files) > 5 and set(index_by("id", state.past)) == {5, 2005}


def test_detector_log_matches_topic_after_crash_between_writes(
    spark, tmp_path, output, run, crash_once
):
    rows = make_edge_case_payments(150)
    topic = FolderTopic(str(tmp_path / "scored"))
    inbox = FileStreamInput(spark, tmp_path / "raw", "transaction_messages")
    # Synthetic malformed messages that the rules cannot evaluate.
    malformed = [
        make_message(1001, "[]"),
        make_message(1002, '{"location": "here"}'),
        make_message(1003, "{"),
    ]

    def start_query(raw_df):
        return detector.start_detector(raw_df, topic, run, feed=output.path)

    crash_once(FolderTopic, "send", after=True)
    with pytest.raises(StreamingQueryException):
        inbox.feed([[*map(as_message, rows[:70]), *malformed]], start_query)
    inbox.feed([map(as_message, rows[70:])], start_query)
    flagged = index_by(
        "msg_offset",
        messages.decode_trusted_scored(topic.read(spark)).filter("anomaly"),
        "detected_types",
    )
    assert flagged == {
        seq: fired
        for seq, fired in brute_force.evaluate_rules_by_seq(rows).items()
        if fired
    }
    assert (
        index_by("msg_offset", output.read().filter("kind = 'detect'"), "detected")
        == flagged
    )
    errors_df = output.read().filter("kind = 'rule_error'")
    assert index_by("msg_offset", errors_df, "reason") == {
        1001: "not_object",
        1002: "bad_location",
    }


def test_non_finite_numbers_are_scored_published_as_strings_and_stored_as_null(
    spark, tmp_path, run
):
    experiment = Experiment(spark, run)
    payment = make_payment(1, 0, transaction_value=INF, location=place(NAN, 2.0))
    FileStreamInput(spark, tmp_path / "raw", "transaction_messages").feed(
        [[as_message(payment)]], experiment.start_detector
    )
    experiment.start_writer(Retry(attempts=1)).awaitTermination()
    payload, (stored,) = json.loads(
        experiment.topic.read(spark).first().msg_value
    ), collect_rows(experiment.store.read())
    assert (payload["transaction_value"], payload["location"], payload["anomaly"]) == (
        "Infinity",
        place("NaN", 2.0),
        True,
    )
    assert (stored["transaction_value"], stored["location"], stored["anomaly"]) == (
        None,
        place(None, 2.0),
        True,
    )


def test_alert_feed_matches_scored_output_after_crash_between_writes(
    spark, inbox, output, run, crash_once
):
    rows = make_edge_case_payments(150)
    alert_feed = VersionedTable(spark, f"{output.path}-feed")

    def start_query(stream):
        return detector.start_scoring(
            stream, output.path, run, alert_feed=alert_feed.path
        )

    crash_once(VersionedTable, "read_added", after=False)
    with pytest.raises(StreamingQueryException):
        inbox.feed([rows[:70]], start_query)
    inbox.feed([rows[70:]], start_query)
    expected = brute_force.evaluate_rules_by_seq(rows)
    assert index_by("seq", output.read(), "detected_types") == expected
    assert index_by("seq", alert_feed.read(), "detected") == {
        seq: fired for seq, fired in expected.items() if fired
    }


def test_new_checkpoint_cannot_reuse_existing_output(spark, inbox, output, run):
    output.append(spark.range(1), version=0)
    with pytest.raises(ValueError, match="another checkpoint"):
        detector.start_scoring(inbox.stream, output.path, run)


def test_detects_bursts_and_location_changes_across_warm_start(spark, tmp_path, run):
    history_rows = [
        make_payment(1, -800_000),
        *(make_payment(seq, 0, location=None) for seq in (2, 3, 4)),
    ]
    live_rows = [
        make_payment(5, 0, location=place(0.0, 20.0)),
        make_payment(6, 1, location=None),
        make_payment(7, 60_000, location=None),
    ]
    snapshot = card_state.snapshot(payments(spark, history_rows))
    topic = FolderTopic(str(tmp_path / "scored"))
    FileStreamInput(spark, tmp_path / "raw", "transaction_messages").feed(
        [[as_message(row)] for row in live_rows],
        lambda raw_df: detector.start_detector(raw_df, topic, run, snapshot=snapshot),
    )
    detected_by_offset = index_by(
        "msg_offset",
        messages.decode_trusted_scored(topic.read(spark)),
        "detected_types",
    )
    assert detected_by_offset == {
        5: ["location_change"],
        6: [],
        7: ["frequent_transaction"],
    }


def test_late_payments_are_scored_at_running_max_event_time_per_card(
    inbox, output, run
):
    rows = make_edge_case_payments(300, seed=3)
    max_event_ms = {}
    adjusted_rows = []
    inbox.feed(
        cut(rows, 4),
        lambda stream: detector.start_event_time_scoring(stream, output.path, run),
    )
    for row in rows:
        card_key = brute_force.get_card_key(row)
        event_ms = row["producer_ts_ms"]
        event_ms = row["arrival_ts_ms"] if event_ms is None else event_ms
        max_event_ms[card_key] = max(event_ms, max_event_ms.get(card_key, event_ms))
        adjusted_rows.append(row | {"arrival_ts_ms": max_event_ms[card_key]})
    assert index_by("seq", output.read(), "clock_ms") == {
        row["seq"]: row["arrival_ts_ms"] for row in adjusted_rows
    }
    assert index_by(
        "seq", output.read(), "detected_types"
    ) == brute_force.evaluate_rules_by_seq(adjusted_rows)


def test_event_time_scoring_counts_batch_once_with_null_cards_and_duplicates(
    inbox, output, run, watch, slicing
):
    rows = [
        make_payment(seq, seq, card_id=None, producer_ts_ms=event_ms)
        for seq, event_ms in enumerate([9, None, 5, 60_010])
    ]
    file_scan_flags = watch(
        type(inbox.stream), "count", lambda df: bool(df.inputFiles())
    )
    inbox.feed(
        [[*rows, rows[2]]],
        lambda stream: detector.start_event_time_scoring(stream, output.path, run),
    )
    assert sum(file_scan_flags) == 1
    scored_rows = sorted(
        map(
            tuple,
            output.read().select("seq", "clock_ms", "late", "window_count").collect(),
        )
    )
    assert scored_rows == [
        (0, 9, False, 1),
        (1, 9, True, 2),
        (2, 9, True, 3),
        (2, 9, True, 4),
        (3, 60_010, False, 1),
    ]


def test_suppressed_alerts_are_counted_across_batches_and_idle_periods(
    inbox, output, run
):
    times = [*range(0, 20_000, 1000), *[10 * HOUR_MS] * 6]
    rows = [
        make_payment(seq, time, transaction_value=STRICT_RULES.freq_min_total / 6)
        for seq, time in enumerate(times)
    ]
    batches = [rows[:8], rows[8:15], rows[15:22], rows[22:]]
    inbox.feed(
        batches, lambda stream: detector.start_quiet_alerts(stream, output.path, run)
    )
    assert index_by("seq", output.read(), "suppressed_before") == {5: 0, 25: 14}


def test_alert_suppression_prunes_unused_columns_and_handles_edge_cases(
    inbox, output, run, watch
):
    rows = make_edge_case_payments(300, seed=5)
    staged_columns = watch(segments, "in_segments", lambda df: set(df.columns))
    inbox.feed(
        [rows],
        lambda stream: detector.start_quiet_alerts(
            stream, output.path, replace(run, batch_rows=160)
        ),
    )
    assert len(staged_columns) == 1 and not staged_columns[0] & {
        "transaction_id",
        "user_id",
        "card_id",
        "producer_ts_ms",
        "anomaly",
    }
    rule_results = zip(rows, brute_force.evaluate_rules(rows, STRICT_RULES))
    covered_by = brute_force.covering(
        (brute_force.get_card_key(row), rule, row["arrival_ts_ms"], row["seq"])
        for row, fired in rule_results
        for rule in fired
    )
    expected_alerts = sorted(
        alert for alert, seq in covered_by.items() if seq == alert[0]
    )
    assert (
        sorted(map(tuple, output.read().select("seq", "rule").collect()))
        == expected_alerts
    )


def test_alert_suppression_applies_lookback_to_payments_but_not_last_alerts(
    inbox, output, run, watch
):
    history_seqs = watch(
        rules,
        "detect",
        lambda df: sorted(row.seq for row in df.filter("not is_new").collect()),
    )
    times = [*[0] * 8, *[HOUR_MS] * 5, HOUR_MS + MINUTE_MS]
    rows = [
        make_payment(seq, time, card_id=None, transaction_value=50.0)
        for seq, time in enumerate(times)
    ]
    inbox.feed(
        [rows[:-1], rows[-1:]],
        lambda stream: detector.start_quiet_alerts(stream, output.path, run),
    )
    assert history_seqs == [[], [8, 9, 10, 11, 12]]
    assert index_by("seq", output.read(), "suppressed_before") == {5: 0, 13: 2}


def test_deduplication_refreshes_ttl_on_each_occurrence_and_evicts_expired_ids(
    spark, inbox, output, run
):
    events = [
        (0, "a"),
        (0, "once"),
        (HOUR_MS, "a"),
        (2 * HOUR_MS, "a"),
        (3 * HOUR_MS + 1, "a"),
    ]
    events += [(3 * HOUR_MS + 1, txn_id) for txn_id in ("a", "", "", None, None)]
    rows = [
        make_payment(seq, time, transaction_id=txn_id)
        for seq, (time, txn_id) in enumerate(events)
    ]
    batches = [rows[:2], rows[2:3], rows[3:4], rows[4:]]
    inbox.feed(
        batches, lambda stream: screening.start_deduplication(stream, output.path, run)
    )
    assert_same_rows(output.read(), [rows[seq] for seq in (0, 1, 4, 6, 7, 8, 9)])
    state_df = VersionedTable(spark, f"{run.checkpoint}/memory/ids").read()
    assert {row.transaction_id for row in state_df.collect()} == {"a"}


def test_sessions_are_written_once_closed_and_reported_while_open(
    spark, inbox, output, run
):
    times = [*range(0, 360_001, 60_000), 420_001, *[HOUR_MS] * 6]
    rows = [
        make_payment(seq, time, transaction_value=0.1) for seq, time in enumerate(times)
    ]
    batches = [rows[:3], rows[3:10], rows[10:]]
    inbox.feed(
        batches, lambda stream: sessions.start_burst_sessions(stream, output.path, run)
    )
    closed_session = ("card", 0, 360_000, 7, 0.7)
    open_session = ("card", HOUR_MS, HOUR_MS, 6, 0.6)
    assert list(map(tuple, output.read().collect())) == [closed_session]
    assert sorted(
        map(tuple, sessions.read_burst_sessions(spark, output.path, run).collect())
    ) == [closed_session, open_session]


def test_write_benchmark_covers_all_accepted_messages_in_eleven_batches(spark, odd_dir):
    accepted_count = messages.decode_scored(
        load(spark, odd_dir, "scored_messages")
    ).count()
    summary_df = streams.benchmark_store_writes(spark, odd_dir).select(
        "store", "batches", "rows"
    )
    assert sorted(map(tuple, summary_df.collect())) == [
        ("document", 11, accepted_count),
        ("sql", 11, accepted_count),
    ]


@pytest.mark.parametrize("after", [False, True])
def test_update_retracts_previous_outcome_exactly_once(
    spark, tmp_path, output, run, crash_once, after
):
    inbox = FileStreamInput(spark, tmp_path / "log", "scored_transactions")

    def start_query(log_df):
        return dashboards.start_accuracy(log_df, output.path, run)

    inbox.feed([[logged(1, 1, "a", anomaly=True), logged(2, 1, "b")]], start_query)
    crash_once(VersionedTable, "replace", after)
    with pytest.raises(StreamingQueryException):
        inbox.feed(
            [[logged(3, 10**6, "a", anomaly=True, ground_truth_anomaly="")]],
            start_query,
        )
    start_query(inbox.stream).awaitTermination()
    assert [
        (str(row.day), row.tp, row.fp, row.tn, row.f1)
        for row in output.read().collect()
    ] == [("1970-01-01", 1, 0, 1, 1.0)]


@pytest.mark.parametrize(
    "arrival",
    ["ts_ms", "ts_ms + if(metric like 'pg%', 200000, 0)"],
    ids=["in step", "lagging"],
)
def test_streaming_throughput_panel_matches_batch_result(
    spark, odd_dir, tmp_path, output, run, arrival
):
    samples_df = load(spark, odd_dir, "metric_samples")
    FileStreamInput(spark, tmp_path / "samples", "metric_samples").feed(
        cut(collect_rows(samples_df.orderBy(F.expr(arrival))), 6),
        lambda stream: dashboards.start_throughput_panel(stream, output.path, run),
    )
    streaming_panel_df = dashboards.read_throughput_panel(spark, output.path)
    assert_same_rows(
        streaming_panel_df.drop("red"), panels.throughput_panel(samples_df)
    )


def test_sigterm_lets_in_flight_batch_finish(inbox, output, tmp_path):
    def process_slow_batch(batch_df, batch_id) -> None:
        os.kill(os.getpid(), signal.SIGTERM)
        sleep(1)
        output.append(batch_df, batch_id)

    query = Run(str(tmp_path / "checkpoint"), interval_ms=50).each_batch(
        inbox.stream, ARRIVAL_ORDER, process_slow_batch
    )
    previous_handler = signal.signal(
        signal.SIGALRM, lambda *_: inbox.put([make_payment(1, 0)])
    )
    signal.alarm(1)
    run_until_stopped(query)
    signal.signal(signal.SIGALRM, previous_handler)
    assert not query.isActive and output.read().count() == 1
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()


@pytest.mark.parametrize("store_is_down", [False, True])
def test_graceful_stop_does_not_wait_for_backlog_or_store_recovery(
    inbox, run, store_is_down
):
    attempted_batch_ids = []

    def process_batch(batch_df, batch_id) -> None:
        attempted_batch_ids.append(batch_id)
        sleep(1)
        if store_is_down:
            raise OSError("made-up outage")

    inbox.put(make_payment(seq, seq) for seq in range(3))
    query = replace(run, batch_rows=1).each_batch(
        inbox.stream, ARRIVAL_ORDER, process_batch, retry=Retry()
    )
    while query.isActive and not attempted_batch_ids:
        sleep(0.01)
    stop_gracefully(query)
    assert set(attempted_batch_ids) == {0} and query.exception() is None

    store_is_down = False
    run.each_batch(inbox.stream, ARRIVAL_ORDER, process_batch).awaitTermination()
    assert attempted_batch_ids[-2:] == [0, 1]
