"""Tables backing live dashboard panels and reports, updated on every micro-batch.

Panel tables are append-only; results from different batches are merged at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.config import MINUTE_MS
from cardwatch.functions import confusion
from cardwatch.functions.times import floor_to, utc_date
from cardwatch.operators import panels, series, timeline, traffic
from cardwatch.operators.joins import join_skewed
from cardwatch.operators.upserts import ID, compact_log, keep_latest_by_key
from cardwatch.schemas import LOG_ORDER
from cardwatch.sources.folders import materialize
from cardwatch.sources.versioned import VersionedTable
from cardwatch.streaming.memory import KeyedStateStore
from cardwatch.streaming.queries import Run, cached

COUNT_WINDOW_MS = 5 * MINUTE_MS
COUNT_SLIDE_MS = MINUTE_MS
LATENESS_THRESHOLD_MS = 15 * MINUTE_MS

_SERIES_KEY = ("store", "series")


def read_anomaly_counts(spark: SparkSession, path: str) -> DataFrame:
    by_window = VersionedTable(spark, path).read().groupBy("window_start_ms", "rule")
    return by_window.agg(
        *(F.sum(name).alias(name) for name in ("alerts", "late_alerts"))
    )


def start_anomaly_counts(log: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Count alerts per rule in sliding windows. Late alerts are counted separately, by processing time.

    No watermark is used, because it would drop replays of old alerts. Counts are additive, so the query is stateless.
    """
    processing_ts_ms = F.coalesce("proc_ts_ms", F.unix_millis("batch_ts"))
    is_on_time = (
        F.try_subtract("producer_ts_ms", processing_ts_ms)
        .between(-LATENESS_THRESHOLD_MS, LATENESS_THRESHOLD_MS)
        .eqNullSafe(True)
    )
    last_window_start = floor_to(
        F.when(is_on_time, F.col("producer_ts_ms")).otherwise(processing_ts_ms),
        COUNT_SLIDE_MS,
    )
    window_starts = F.sequence(
        last_window_start - COUNT_WINDOW_MS + COUNT_SLIDE_MS,
        last_window_start,
        F.lit(COUNT_SLIDE_MS),
    )
    table = VersionedTable(log.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            batch_df.withColumn("rule", F.explode(traffic.recorded_rules()))
            .withColumn("window_start_ms", F.explode(window_starts))
            .groupBy("window_start_ms", "rule")
            .agg(
                F.count_if(is_on_time).alias("alerts"),
                F.count_if(~is_on_time).alias("late_alerts"),
            )
        )
        table.append(counts, batch_id)

    return run.each_batch(
        log.filter(F.size("detected_types") > 0), LOG_ORDER, process_batch, [output]
    )


def start_accuracy(log: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Incrementally update daily accuracy. A revised transaction retracts its previous outcome, regardless of age."""
    spark = log.sparkSession
    keep_latest_outcome = keep_latest_by_key([ID], ["batch_no"])
    state_schema = f"{ID} string, day date, outcome string, batch_no bigint"
    outcome_store = KeyedStateStore(
        spark, run, "outcomes", state_schema, [ID], keep_latest_outcome
    )
    report_table = VersionedTable(
        spark, output, "day date, tp bigint, fp bigint, tn bigint, fn bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with outcome_store.recall(batch_df, batch_id) as state:
            previous_outcomes = (
                keep_latest_outcome(state.past)
                .drop("batch_no")
                .toDF(ID, "first_day", "old_outcome")
            )
            day = F.coalesce("first_day", utc_date(F.unix_millis("ingest_ts"))).alias(
                "day"
            )
            compacted = compact_log(batch_df, last=["outcome"]).join(
                previous_outcomes, ID, "left"
            )
            updates = materialize(compacted.select(ID, day, "outcome", "old_outcome"))
            state.remember(
                updates.withColumn("batch_no", F.lit(batch_id).cast("bigint"))
            )
        additions, retractions = (
            updates.groupBy("day").agg(*confusion.outcome_counts(F.col(name), weight))
            for name, weight in (("outcome", 1), ("old_outcome", -1))
        )
        combined_counts = (
            report_table.read(before=batch_id).union(additions).union(retractions)
        )
        totals = combined_counts.groupBy("day").agg(
            *(F.sum(name).alias(name) for name in confusion.OUTCOMES)
        )
        report_table.replace(
            totals.withColumns(confusion.ratios(confusion.SCORES)), batch_id
        )

    outcomes = log.select(
        ID, "batch_id", "seq", "batch_ts", confusion.recorded_outcome().alias("outcome")
    )
    return run.each_batch(outcomes, LOG_ORDER, process_batch, [output])


def read_throughput_panel(spark: SparkSession, path: str) -> DataFrame:
    return keep_latest_by_key([*_SERIES_KEY, "step_ms"], ["batch_no"])(
        VersionedTable(spark, path).read()
    ).drop("batch_no")


def start_throughput_panel(samples: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Incrementally update the throughput panel. Each micro-batch recomputes only the time steps it can affect.

    Event time is tracked per series, so one series can lag arbitrarily far behind the others.
    """
    spark = samples.sparkSession
    panel_table = VersionedTable(spark, output)
    state_schema = "store string, series string, ts_ms bigint, value double"
    point_store = KeyedStateStore(
        spark, run, "points", state_schema, _SERIES_KEY, _filter_last_rate_window
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        points = panels.select_write_counters(batch_df).drop("metric")
        with cached(points), point_store.recall(points, batch_id) as state:
            state.remember(points)
            rates = panels.compute_throughput(
                series.deduplicate_samples(points.unionByName(state.past))
            )
            min_ts_by_series = points.groupBy(*_SERIES_KEY).agg(
                F.min("ts_ms").alias("since_ms")
            )
            affected_rates = (
                join_skewed(rates, min_ts_by_series, _SERIES_KEY)
                .filter("step_ms >= since_ms")
                .drop("since_ms")
            )
            extra_columns = {
                "red": panels.is_above_red_threshold(),
                "batch_no": F.lit(batch_id).cast("bigint"),
            }
            panel_table.append(affected_rates.withColumns(extra_columns), batch_id)

    return run.each_batch(
        samples.filter(series.matches_series(*panels.WRITE_COUNTERS)),
        ["ts_ms"],
        process_batch,
        [output],
    )


def _filter_last_rate_window(points: DataFrame) -> DataFrame:
    latest_ts_ms = timeline.running_max(F.col("ts_ms")).reversed()
    with_latest_ts = timeline.scan(
        series.deduplicate_samples(points),
        _SERIES_KEY,
        ["ts_ms"],
        newest_ms=latest_ts_ms,
    )
    return with_latest_ts.filter(
        F.col("newest_ms") - F.col("ts_ms") <= series.RATE_WINDOW_MS
    ).drop("newest_ms")
