"""Start, retry and stop streaming queries, and split their input into ordered batches of bounded size."""

from __future__ import annotations

import contextlib
import itertools
import logging
import signal
import threading
import time
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardwatch.sources import folders, segments
from cardwatch.sources.versioned import VersionedTable

BatchHandler = Callable[[DataFrame, int], None]

_log = logging.getLogger(__name__)
_stop_signals: weakref.WeakValueDictionary[str, _StopSignal] = (
    weakref.WeakValueDictionary()
)


@dataclass(frozen=True)
class Retry:
    """Maximum attempts per batch before the query fails (None for unlimited), and the delay between attempts."""

    attempts: int | None = None
    pause_sec: float = 0.5


@dataclass(frozen=True)
class Run:
    """Streaming query settings: checkpoint location, trigger interval and maximum batch size.

    Without an interval, the query processes the available data and stops. In both modes, restarting with the same
    checkpoint resumes it. `batch_rows` defaults to `spark.cardwatch.segment.rows`. Card state is retained
    indefinitely unless `forget_after_ms` limits how far a card may lag behind the rest of the stream.
    """

    checkpoint: str
    interval_ms: int | None = None
    batch_rows: int | None = None
    forget_after_ms: int | None = None

    def __post_init__(self) -> None:
        if self.batch_rows is not None and self.batch_rows < 1:
            raise ValueError("a batch must have room for at least one row")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        has_interval = self.interval_ms is not None
        trigger = (
            {"processingTime": f"{self.interval_ms} milliseconds"}
            if has_interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def to_parquet(self, stream_df: DataFrame, path: str) -> StreamingQuery:
        """Append the stream's rows to a plain Parquet folder, exactly once."""
        return self.start(stream_df.writeStream.format("parquet").option("path", path))

    def row_limit(self, spark: SparkSession) -> int:
        return self.batch_rows or segments.get_default_segment_rows(spark)

    def rows_in_batch(self, spark: SparkSession) -> int:
        """Return the current batch's row count without scanning it. Call from an `each_batch` handler."""
        return _BatchCheckpoint(spark, f"{self.checkpoint}/batches").batch_rows()

    def each_batch(
        self,
        stream_df: DataFrame,
        order_by: Sequence[Column | str],
        handler: BatchHandler,
        output_paths: Iterable[str] = (),
        retry: Retry = Retry(attempts=1),
    ) -> StreamingQuery:
        """Run an idempotent `handler` on consecutive batches, with batch IDs starting at 0.

        A file source knows neither the order nor the count of the rows in its files, so each trigger reads all
        available input and splits it into batches by `order_by`. After a failure or a stop, the last started batch
        is replayed with the same ID and rows, and the query continues from there.

        `output_paths` are the tables that the handler writes to, versioned by batch ID. A new checkpoint restarts
        at 0 and would treat its batches as already written, so it is rejected if any of those tables has data.
        """
        spark = stream_df.sparkSession
        if not folders.exists(spark, f"{self.checkpoint}/offsets"):
            for path in output_paths:
                if VersionedTable(spark, path).exists():
                    raise ValueError(
                        f"{path} was written under another checkpoint than {self.checkpoint}"
                    )
        batch_checkpoint = _BatchCheckpoint(spark, f"{self.checkpoint}/batches")
        stop_signal = _StopSignal(spark)

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            for attempt in itertools.count(1):
                try:
                    with folders.scratch_scope():
                        return handler(batch_df, batch_id)
                except Exception:
                    if (
                        retry.attempts is not None
                        and attempt >= retry.attempts
                        or stop_signal.has_stopped()
                    ):
                        raise
                    _log.warning(
                        "batch %d failed and will be tried again",
                        batch_id,
                        exc_info=attempt == 1,
                    )
                stop_signal.pause(retry.pause_sec)

        def run_trigger(trigger_df: DataFrame, trigger_id: int) -> None:
            first_batch_id, replay_range = batch_checkpoint.resume(trigger_id)
            with folders.scratch_scope():
                batches = segments.in_segments(
                    folders.materialize(trigger_df),
                    order_by,
                    self.row_limit(spark),
                    replay_range,
                )
                for batch_id, (rows, batch_df) in enumerate(batches, first_batch_id):
                    if batch_id > first_batch_id:
                        stop_signal.pause(0)
                    # Skip empty batches except batch 0, which initializes the output schemas.
                    if rows or not batch_id:
                        batch_checkpoint.move_to(batch_id, trigger_id, rows)
                        run_batch(batch_df, batch_id)

        stop_signal.query = self.start(stream_df.writeStream.foreachBatch(run_trigger))
        _stop_signals[stop_signal.query.runId] = stop_signal
        return stop_signal.query


class _BatchCheckpoint:
    """Tracks the last started batch: its ID, its trigger ID and its row range within that trigger.

    The values are encoded in the name of an empty folder, since folder creation is atomic.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._own: folders.ManagedFolder | None = None

    def resume(self, trigger_id: int) -> tuple[int, range | None]:
        """Return the ID of the first batch to run in this trigger, and its row range if it is being replayed."""
        names = folders.list_names(self._spark, self._path)
        if not names:
            return trigger_id, None
        batch_id, last_trigger_id, start, stop = map(int, names[-1].split("-"))
        return (
            (batch_id, range(start, stop))
            if last_trigger_id == trigger_id
            else (batch_id + 1, None)
        )

    def batch_rows(self) -> int:
        *_, start, stop = map(
            int, folders.list_names(self._spark, self._path)[-1].split("-")
        )
        return stop - start

    def move_to(self, batch_id: int, trigger_id: int, rows: range) -> None:
        path = f"{self._path}/{batch_id:010d}-{trigger_id}-{rows.start}-{rows.stop}"
        if not folders.exists(self._spark, path):
            folders.make_folder(self._spark, path)
            if self._own:
                self._own.remove()
            self._own = folders.ManagedFolder(self._spark, path)


class _StopSignal:
    """Lets `stop_gracefully` stop a query between the batches of one trigger, or during a retry delay."""

    def __init__(self, spark: SparkSession) -> None:
        self.query: StreamingQuery | None = None
        self.pulled = threading.Event()
        self.holding = threading.Event()
        # Sleep on the query's own JVM thread so that Spark can interrupt it and treat that as a clean stop.
        self._sleep_ms = spark._jvm.java.lang.Thread.sleep

    def has_stopped(self) -> bool:
        return self.query is not None and not self.query.isActive

    def pause(self, seconds: float) -> None:
        self._sleep_ms(round(1000 * seconds))
        if self.pulled.is_set():
            self.holding.set()
            self._sleep_ms(60_000)
            raise InterruptedError("the query was asked to stop")


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lineage is kept, so a lost executor's partitions are recomputed."""
    # Allow partitions of small cached results to be coalesced, to avoid writing many small files.
    rows.sparkSession.conf.set(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
    )
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def stop_gracefully(query: StreamingQuery, poll_sec: float = 0.1) -> None:
    """Wait for the in-flight batch to finish its writes, then stop the query."""

    def get_last_progress() -> tuple[int, str] | None:
        progress = query.lastProgress
        return progress and (progress.batchId, progress.timestamp)

    initial_progress = get_last_progress()
    stop_signal = _stop_signals.get(query.runId)
    if stop_signal:
        stop_signal.pulled.set()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_progress() == initial_progress
    ):
        if stop_signal and stop_signal.holding.is_set():
            break
        time.sleep(poll_sec)
    query.stop()


def run_until_stopped(*queries: StreamingQuery, poll_sec: float = 0.2) -> None:
    """Block until all queries terminate, one of them fails, or the process receives SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    shutdown_signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in shutdown_signals
    }
    try:
        while any(query.isActive for query in queries) and not any(
            query.exception() for query in queries
        ):
            if stop_requested.wait(poll_sec):
                break
        for query in queries:
            stop_gracefully(query)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    for query in queries:
        query.awaitTermination()
