"""Streaming jobs that process all available input and return their final output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.config import FREQUENT, LOCATION_CHANGE
from cardwatch.functions.payments import flatten_location
from cardwatch.operators import card_state, messages
from cardwatch.plans import inputs
from cardwatch.schemas import SCORED_COLUMNS
from cardwatch.sources.folders import make_scratch_folder, new_work_path
from cardwatch.sources.relational import RelationalStore
from cardwatch.sources.store import TransactionStore
from cardwatch.sources.tables import stream_table
from cardwatch.sources.topics import FolderTopic
from cardwatch.sources.versioned import VersionedTable, publish
from cardwatch.streaming import dashboards, detector, screening, sessions, writers
from cardwatch.streaming.experiment import Experiment
from cardwatch.streaming.queries import Retry, Run

# 2025-03-04 18:10 UTC, the cutover from the backfill to the streaming detector.
HANDOVER_MS = 1_741_111_800_000
FLUSH_ROWS = 500
BENCHMARK_BATCHES = 11

_RAW = "transaction_messages"
_SCORED = "scored_messages"
_LOG = "scored_transactions"
# Callers block on these jobs, so their writers stop retrying after about ten seconds.
_RETRY = Retry(attempts=20)


def _create_run(spark: SparkSession, purpose: str) -> tuple[str, Run]:
    folder = new_work_path(spark, purpose)
    return f"{folder}/output", Run(f"{folder}/checkpoint")


def _run_to_output_path(
    start: Callable[..., StreamingQuery], stream: DataFrame, **options
) -> str:
    """Run a job that takes `(stream, output, run)` and return its output path."""
    output, run = _create_run(
        stream.sparkSession, start.__name__.removeprefix("start_")
    )
    start(stream, output=output, run=run, **options).awaitTermination()
    return output


def _run_and_read_output(
    start: Callable[..., StreamingQuery], stream: DataFrame, **options
) -> DataFrame:
    return VersionedTable(
        stream.sparkSession, _run_to_output_path(start, stream, **options)
    ).read()


def _read_scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return writers.scored_log(inputs.read_stream(spark, data_dir, _SCORED))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input topic as a stream from its earliest offset, and archive every message exactly once."""
    output, run = _create_run(spark, "raw-archive")
    raw = inputs.read_stream(spark, data_dir, _RAW)
    run.to_parquet(raw, output).awaitTermination()
    return spark.read.schema(raw.schema).parquet(output)


def write_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming detector and return its published JSON messages as a consumer receives them."""
    output, run = _create_run(spark, "detector")
    topic = FolderTopic(output)
    detector.start_detector(
        inputs.read_stream(spark, data_dir, _RAW), topic, run
    ).awaitTermination()
    return topic.read(spark).drop("topic")


def detect_anomalies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming detector: read raw payment messages, apply the three rules, and publish every scored row."""
    return flatten_location(
        messages.decode_trusted_scored(write_scored(spark, data_dir))
    )


def stream_detector_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming detector's log: alerts with their card history, and messages it could not score."""
    folder, run = _create_run(spark, "detector")
    topic = FolderTopic(f"{folder}/scored")
    feed = f"{folder}/feed"
    detector.start_detector(
        inputs.read_stream(spark, data_dir, _RAW), topic, run, feed=feed
    ).awaitTermination()
    return VersionedTable(spark, feed).read()


def detect_store_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the experiment end to end: score raw messages, upsert results by id, and report accuracy from the store."""
    experiment = Experiment(spark, Run(new_work_path(spark, "experiment")))
    experiment.start_detector(
        inputs.read_stream(spark, data_dir, _RAW)
    ).awaitTermination()
    experiment.start_writer(_RETRY).awaitTermination()
    return experiment.report()


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of typed payments. The output matches the backfill regardless of micro-batch size."""
    scored = _run_and_read_output(
        detector.start_scoring, inputs.read_stream(spark, data_dir)
    )
    return flatten_location(scored.select("seq", *SCORED_COLUMNS)).drop("proc_ts_ms")


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score typed payments with a planned restart at the cutover time, resuming from the checkpoint alone."""
    output, run = _create_run(spark, "resumed")
    archive = inputs.archive(spark, data_dir)
    is_before_cutover = F.col("arrival_ts_ms") < HANDOVER_MS
    input_dir = make_scratch_folder(spark, "inbox")
    for part in (archive.filter(is_before_cutover), archive.filter(~is_before_cutover)):
        part.write.mode("append").parquet(input_dir)
        detector.start_scoring(
            stream_table(spark, input_dir, "card_transactions"), output, run
        ).awaitTermination()
    return (
        VersionedTable(spark, output)
        .read()
        .select("seq", "detected_types", "anomaly", "anomaly_type")
    )


def stream_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the frequency rule to the stream, returning each payment's flag and its card's rolling payment count."""
    scored = _run_and_read_output(
        detector.start_scoring, inputs.read_stream(spark, data_dir), evidence=True
    )
    flagged = F.array_contains("detected_types", FREQUENT).alias("flagged")
    return scored.select("seq", "card_key", "window_count", flagged)


def stream_location_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the location rule to the stream, including the time and distance from the card's previous location."""
    scored = _run_and_read_output(
        detector.start_scoring, inputs.read_stream(spark, data_dir), evidence=True
    )
    flagged = F.array_contains("detected_types", LOCATION_CHANGE).alias("flagged")
    return scored.select("seq", "card_key", "gap_ms", "distance_km", flagged)


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feed of flagged cards alongside the full scored stream, and return the feed."""
    feed = new_work_path(spark, "alert-feed")
    _run_to_output_path(
        detector.start_scoring, inputs.read_stream(spark, data_dir), alert_feed=feed
    )
    return VersionedTable(spark, feed).read()


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut over from a backfill to the streaming detector, using a state snapshot to preserve card history."""
    is_before_cutover = F.col("arrival_ts_ms") < HANDOVER_MS
    history = inputs.archive(spark, data_dir).filter(is_before_cutover)
    stream = inputs.read_stream(spark, data_dir).filter(~is_before_cutover)
    snapshot = publish(card_state.snapshot(history), new_work_path(spark, "card-state"))
    scored = _run_and_read_output(
        detector.start_scoring, stream, snapshot=snapshot, evidence=True
    )
    return scored.select("seq", "card_key", "window_count", "anomaly", "detected_types")


def stream_score_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream by event time. Late payments are evaluated at the latest event time seen for their card."""
    return _run_and_read_output(
        detector.start_event_time_scoring, inputs.read_stream(spark, data_dir)
    )


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector with alert suppression: a minimum total for bursts and a cooldown for repeated alerts."""
    return _run_and_read_output(
        detector.start_quiet_alerts, inputs.read_stream(spark, data_dir)
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the payment stream by transaction id, retaining each id in state for an hour."""
    deduplicated = _run_and_read_output(
        screening.start_deduplication, inputs.read_stream(spark, data_dir)
    )
    return deduplicated.select(
        "seq", "arrival_ts_ms", "transaction_id", "card_id", "transaction_value"
    )


def stream_registry_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming payment's card, user and spending limit against the registry."""
    cards = inputs.cards(spark, data_dir)
    output = _run_to_output_path(
        screening.start_registry_checks,
        inputs.read_stream(spark, data_dir),
        cards=cards,
    )
    return spark.read.schema("seq bigint, finding string, card_id string").parquet(
        output
    )


def stream_burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize payments by card and return one row per burst."""
    output, run = _create_run(spark, "sessions")
    sessions.start_burst_sessions(
        inputs.read_stream(spark, data_dir), output, run
    ).awaitTermination()
    return sessions.read_burst_sessions(spark, output, run)


def stream_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per rule in five-minute windows sliding every minute, with late alerts counted separately."""
    output = _run_to_output_path(
        dashboards.start_anomaly_counts, inputs.read_stream(spark, data_dir, _LOG)
    )
    return dashboards.read_anomaly_counts(spark, output)


def stream_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a daily confusion matrix, retracting the previous outcome when a transaction is updated."""
    return _run_and_read_output(
        dashboards.start_accuracy, inputs.read_stream(spark, data_dir, _LOG)
    )


def stream_throughput_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the throughput panel from streaming metric samples, flagging values that reach its red threshold."""
    output = _run_to_output_path(
        dashboards.start_throughput_panel,
        inputs.read_stream(spark, data_dir, "metric_samples"),
    )
    return dashboards.read_throughput_panel(spark, output)


def store_scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scored messages into the existing store. Writes are idempotent across retries and restarts."""
    path, run = _create_run(spark, "store-writer")
    store = TransactionStore(spark, path)
    store.load(inputs.stored_transactions(spark, data_dir))
    writers.start_store_writer(
        _read_scored_stream(spark, data_dir), store, run, retry=_RETRY
    ).awaitTermination()
    return flatten_location(store.read())


def stream_flush_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report write statistics for each 500-message flush to the store, with a running total of rows written."""
    folder, run = _create_run(spark, "store-writer")
    store = TransactionStore(spark, f"{folder}/store")
    report = f"{folder}/report"
    store.load(inputs.stored_transactions(spark, data_dir))
    writers.start_store_writer(
        _read_scored_stream(spark, data_dir), store, run, report, FLUSH_ROWS
    ).awaitTermination()
    return VersionedTable(spark, report).read()


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the document store from scratch by streaming the typed scored log into it."""
    path, run = _create_run(spark, "store-writer")
    store = TransactionStore(spark, path)
    writers.start_store_writer(
        inputs.read_stream(spark, data_dir, _LOG), store, run, retry=_RETRY
    ).awaitTermination()
    return flatten_location(store.read())


def write_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scored rows into a SQL table keyed by transaction id, and read it back."""
    folder, run = _create_run(spark, "relational-writer")
    database = RelationalStore.temporary(spark, folder)
    writers.start_relational_writer(
        inputs.read_stream(spark, data_dir, _LOG), database, run, _RETRY
    ).awaitTermination()
    return database.read()


def benchmark_store_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the same scored messages to both stores, and measure the write throughput and latency of each."""
    folder, run = _create_run(spark, "write-benchmark")
    stores = {
        "document": TransactionStore(spark, f"{folder}/store"),
        "sql": RelationalStore.temporary(spark, folder),
    }
    batch_rows = (
        messages.decode_scored(inputs.scored_messages(spark, data_dir)).count()
        // BENCHMARK_BATCHES
        + 1
    )
    run = replace(run, batch_rows=min(batch_rows, run.row_limit(spark)))
    timings = f"{folder}/timings"
    writers.start_write_benchmark(
        _read_scored_stream(spark, data_dir), stores, timings, run
    ).awaitTermination()
    return writers.summarize_timings(VersionedTable(spark, timings).read())
