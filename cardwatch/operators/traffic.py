"""Volume, delay and latency, computed from payment records rather than from exported metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import DAY_MS, HOUR_MS, MINUTE_MS
from cardwatch.functions.payments import card_key, delivery_delay, ingest_ms
from cardwatch.functions.times import floor_to, utc_date
from cardwatch.operators import rules, timeline
from cardwatch.operators.upserts import compact_log
from cardwatch.sources.folders import materialize

# Sketch sizes: a rank error of 0.01%, a count error of about 0.8%, and a frequency error below 0.03%.
_PERCENTILE_ACCURACY = 10_000
_DISTINCT_SKETCH_BITS = 14
_FREQUENT_ITEMS_TRACKED = 10_000


def store_throughput(stored: DataFrame) -> DataFrame:
    """Compute inserts per second for each minute with at least one insert."""
    writes = stored.groupBy(floor_to(ingest_ms(), MINUTE_MS).alias("minute_ms")).agg(
        F.count("*").alias("writes")
    )
    return writes.withColumn("writes_per_sec", F.col("writes") / 60)


def _latencies(stored: DataFrame) -> DataFrame:
    """Unpivot latencies to one row per stored row and `stage`, skipping stages with a missing timestamp."""
    stages = {
        "detect": F.try_subtract("proc_ts_ms", "producer_ts_ms"),
        "write": F.try_subtract(ingest_ms(), "proc_ts_ms"),
        "total": F.try_subtract(ingest_ms(), "producer_ts_ms"),
    }
    by_stage = stored.withColumns(stages).unpivot(
        "ingest_ts", list(stages), "stage", "latency_ms"
    )
    return by_stage.filter(F.col("latency_ms").isNotNull())


def stage_latency(stored: DataFrame) -> DataFrame:
    """Compute exact latency statistics for each stage from producer to detector to store.

    Spark's exact `percentile` collects all values of a group in one task. Here the distinct values are ranked
    in parallel instead, and each percentile is interpolated between the two adjacent ranks.
    """
    latency = F.col("latency_ms")
    row_count = F.col("count")
    cumulative_count = F.col("through")
    ranked = timeline.scan(
        materialize(_latencies(stored).groupBy("stage", latency).count()),
        ["stage"],
        ["latency_ms"],
        through=timeline.running_sum(row_count),
        beyond=timeline.running_sum(row_count, inclusive=False).reversed(),
    )

    def interpolate_percentile(quantile: float) -> Column:
        rank = quantile * (cumulative_count + F.coalesce("beyond", F.lit(0)) - 1)
        lower, upper = (
            F.min(F.when(cumulative_count > round_fn(rank), latency)).cast("double")
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return ranked.groupBy("stage").agg(
        F.sum(row_count).alias("n"),
        F.sum(F.when(latency < 0, row_count).otherwise(0)).alias("negatives"),
        (F.sum(latency.cast("double") * row_count) / F.sum(row_count)).alias("mean_ms"),
        interpolate_percentile(0.5).alias("p50_ms"),
        interpolate_percentile(0.95).alias("p95_ms"),
        F.max(latency).alias("max_ms"),
    )


def approx_latency_percentiles(stored: DataFrame) -> DataFrame:
    """Estimate median and tail latency per day and stage using mergeable sketches."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    percentiles = F.percentile_approx(
        "latency_ms", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        _latencies(stored)
        .groupBy(utc_date(ingest_ms()).alias("day"), "stage")
        .agg(
            F.count("*").alias("n"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_active_cards(stored: DataFrame) -> DataFrame:
    """Estimate distinct cards, users and alerted cards per hour, per day and overall by merging hourly HLL sketches."""
    card_id = F.col("card_id")
    id_columns = {
        "cards": card_id,
        "users": F.col("user_id"),
        "alerted_cards": F.when(F.col("anomaly"), card_id),
    }
    # Hash the ids because the sketch ignores empty strings, which are valid ids here.
    sketches = (
        F.hll_sketch_agg(
            F.when(id_column.isNotNull(), F.xxhash64(id_column)), _DISTINCT_SKETCH_BITS
        ).alias(name)
        for name, id_column in id_columns.items()
    )
    hour = F.col("hour_ms")
    periods = F.create_map(
        F.lit("hour"),
        hour,
        F.lit("day"),
        floor_to(hour, DAY_MS),
        F.lit("all"),
        F.lit(0),
    )
    return (
        stored.groupBy(floor_to(ingest_ms(), HOUR_MS).alias("hour_ms"))
        .agg(F.count("*").alias("transactions"), *sketches)
        .select("*", F.explode(periods).alias("grain", "period_ms"))
        .groupBy("grain", "period_ms")
        .agg(
            F.sum("transactions").alias("transactions"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
    )


def heavy_hitter_cards(payments: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find each day's most frequent card keys: all with at least `min_share` of its payments, none below half that."""
    top_k = math.ceil(2 / min_share)
    max_items_tracked = max(_FREQUENT_ITEMS_TRACKED, 10 * top_k)
    top_cards = F.call_function(
        "approx_top_k", card_key(), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        payments.groupBy(utc_date(F.col("arrival_ts_ms")).alias("day"))
        .agg(F.count("*").alias("day_rows"), top_cards.alias("busiest"))
        .select("day", "day_rows", F.inline("busiest").alias("card_key", "est_rows"))
        .filter(F.col("est_rows") >= 0.75 * min_share * F.col("day_rows"))
        .select("day", "card_key", "day_rows", "est_rows")
    )


def late_arrival_profile(payments: DataFrame) -> DataFrame:
    """Summarize delivery delays per arrival hour, and count payments that arrived out of order for their card."""
    producer_ts = F.col("producer_ts_ms")
    delay = delivery_delay()
    max_prior_producer_ts = timeline.running_max(producer_ts, inclusive=False)
    return (
        timeline.scan(
            rules.with_key_and_clock(payments),
            rules.CARD,
            rules.CLOCK_ORDER,
            newest_sent_ms=max_prior_producer_ts,
        )
        .groupBy(floor_to(F.col("arrival_ts_ms"), HOUR_MS).alias("hour_ms"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(producer_ts.isNull()).alias("untimed"),
            F.count_if(delay < 0).alias("early"),
            F.count_if(delay > MINUTE_MS).alias("over_1m"),
            F.count_if(delay > 15 * MINUTE_MS).alias("over_15m"),
            F.max(delay).alias("max_delay_ms"),
            F.count_if(producer_ts < F.col("newest_sent_ms")).alias("out_of_order"),
        )
    )


def recorded_rules() -> Column:
    """Return the distinct non-null rule names in a scored row's `detected_types`."""
    return F.array_distinct(F.array_compact(F.coalesce("detected_types", F.array())))


def anomaly_counts(log: DataFrame) -> DataFrame:
    """Count alerts per hour and rule, using only the latest version of each transaction."""
    hour = floor_to(F.coalesce("producer_ts_ms", F.unix_millis("batch_ts")), HOUR_MS)
    latest = compact_log(
        log.withColumn("hour_ms", hour), last=["hour_ms", "card_id", "detected_types"]
    )
    rule = F.col("rule")
    # Append a null rule to each transaction so the same pass also counts total transactions per hour.
    counts = materialize(
        latest.withColumn(
            "rule",
            F.explode(F.array_append(recorded_rules(), F.lit(None).cast("string"))),
        )
        .groupBy("hour_ms", rule)
        .agg(
            F.count("*").alias("alerts"),
            F.count_distinct(F.when(rule.isNotNull(), F.col("card_id"))).alias("cards"),
        )
    )
    totals = counts.filter(rule.isNull()).select(
        "hour_ms", F.col("alerts").alias("transactions")
    )
    rate = (F.col("alerts") / F.col("transactions")).alias("alert_rate")
    return (
        counts.filter(rule.isNotNull())
        .join(totals, "hour_ms")
        .select(*counts.columns, rate)
    )


def write_backlog(stored: DataFrame) -> DataFrame:
    """Compute the write backlog's size and age for each minute in which a payment entered or left it.

    A row is pending from its scoring time until its write time. Rows that were not scored before they were written are
    ignored. Each minute is aggregated independently, over at most 60,000 timestamps, and only its totals carry forward.
    """
    scored_ms = F.col("proc_ts_ms")
    time_ms = F.col("time_ms")
    is_write = F.col("is_write")
    event_counts = (
        stored.filter(scored_ms < ingest_ms())
        .withColumn("is_write", F.explode(F.lit([False, True])))
        .groupBy(F.when(is_write, ingest_ms()).otherwise(scored_ms).alias("time_ms"))
        .agg(
            F.count_if(~is_write).alias("entered"),
            F.count_if(is_write).alias("written"),
            F.min(F.when(is_write, scored_ms)).alias("oldest_ms"),
        )
        .withColumn("minute_ms", floor_to(time_ms, MINUTE_MS))
    )
    minute = F.col("minute_ms")
    backlog_delta = F.col("entered") - F.col("written")
    minute_stats = materialize(
        event_counts.withColumn(
            "rise",
            F.sum(backlog_delta).over(Window.partitionBy(minute).orderBy(time_ms)),
        )
        .groupBy(minute)
        .agg(
            F.sum("entered").alias("entered"),
            F.sum("written").alias("written"),
            F.min("oldest_ms").alias("oldest_ms"),
            F.min(time_ms).alias("first_ms"),
            F.max("rise").alias("rise"),
            F.min_by(time_ms, F.struct(-F.col("rise"), time_ms)).alias("risen_ms"),
        )
    )
    # If the backlog is non-empty, its oldest row is the earliest-scored row written in a later minute.
    negated_oldest_pending_ms = timeline.running_max(
        -F.col("oldest_ms"), inclusive=False
    ).reversed()
    peaks_at_start = (F.col("first_ms") > minute) & (F.col("rise") <= 0)
    end_backlog = F.col("end_backlog")
    cumulative_stats = timeline.scan(
        minute_stats,
        [],
        ["minute_ms"],
        end_backlog=timeline.running_sum(backlog_delta),
        age=negated_oldest_pending_ms,
    )
    return cumulative_stats.select(
        minute,
        "entered",
        "written",
        (
            end_backlog
            - backlog_delta
            + F.when(peaks_at_start, 0).otherwise(F.col("rise"))
        ).alias("peak_backlog"),
        F.when(peaks_at_start, minute).otherwise(F.col("risen_ms")).alias("peak_at_ms"),
        end_backlog,
        F.when(end_backlog > 0, F.try_add(minute + (MINUTE_MS - 1), "age")).alias(
            "oldest_wait_ms"
        ),
    )
