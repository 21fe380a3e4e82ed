"""Streaming anomaly detector for raw messages, plus variants for typed payment streams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.config import STRICT_RULES, RuleConfig
from cardwatch.functions.payments import event_time
from cardwatch.operators import card_state, cooldown, messages, rules, timeline
from cardwatch.operators.upserts import keep_latest_by_key
from cardwatch.schemas import ARRIVAL_ORDER, LOCATION_TYPE
from cardwatch.sources.folders import materialize
from cardwatch.sources.topics import FolderTopic, Topic
from cardwatch.sources.versioned import VersionedTable
from cardwatch.streaming.memory import IS_NEW, KeyedStateStore, union_with_state
from cardwatch.streaming.queries import Run, cached

# Rejection reasons reported as rule errors, since the message itself is valid JSON.
_RULE_ERRORS = ("not_object", "bad_location")

_get_latest_per_chain = keep_latest_by_key(
    cooldown.COOLDOWN_KEY, [*rules.CLOCK_ORDER, "weight"]
)


def create_card_state_store(
    spark: SparkSession,
    run: Run,
    config: RuleConfig,
    order_by: Sequence[str] = rules.CLOCK_ORDER,
) -> KeyedStateStore:
    """Create a state store for each card's latest window of payments (by its own clock) and last known location."""
    order_columns_ddl = ", ".join(f"{name} bigint" for name in order_by)
    return KeyedStateStore(
        spark,
        run,
        "cards",
        f"card_key string, {order_columns_ddl}, location {LOCATION_TYPE}, transaction_value double",
        rules.CARD,
        condense=lambda df: card_state.prune_history(df, config, order_by),
        horizon_ms=(
            None
            if run.forget_after_ms is None
            else max(run.forget_after_ms, config.horizon_ms)
        ),
    )


def start_detector(
    raw_df: DataFrame,
    sink: Topic,
    run: Run,
    config: RuleConfig = RuleConfig(),
    snapshot: DataFrame | None = None,
    feed: str | None = None,
) -> StreamingQuery:
    """Score raw payment messages by arrival time and publish one scored message per valid input.

    The query fails fast so that errors are visible, and resumes from its checkpoint on restart.
    `snapshot` seeds a new query with card history. The `feed` table receives every alert with its
    history aggregates, and every message that the rules could not evaluate.
    """
    spark = raw_df.sparkSession
    order_by = messages.CLOCK_ORDER
    state_store = create_card_state_store(spark, run, config, order_by)
    if snapshot is not None:
        # Subtract one microsecond so that history sorts before every message in the same millisecond.
        state_store.seed(
            card_state.history_rows(snapshot).withColumn(
                "arrival_us", F.col("clock_ms") * 1000 - 1
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        payments_df = rules.with_key_and_clock(messages.parse_payments(batch_df))
        with cached(payments_df), state_store.extended(
            payments_df, batch_id
        ) as combined_df:
            if feed:
                detected_df = materialize(
                    _detect_with_evidence(combined_df, config, order_by).filter(IS_NEW)
                )
            else:
                detected_df = rules.detect(combined_df, config, order_by).filter(IS_NEW)
            sink.send(
                messages.encode_scored(
                    rules.to_scored_records(detected_df, "arrival_us")
                ),
                batch_id,
            )
        if feed:
            VersionedTable(spark, feed).append(
                _build_feed_entries(batch_df, detected_df), batch_id
            )

    output_paths = filter(
        None, [sink.path if isinstance(sink, FolderTopic) else None, feed]
    )
    return run.each_batch(
        raw_df, [F.unix_micros("msg_ts"), "msg_offset"], process_batch, output_paths
    )


def _detect_with_evidence(
    df: DataFrame, config: RuleConfig, order_by: Sequence[str] = rules.CLOCK_ORDER
) -> DataFrame:
    """Evaluate the rules like `rules.detect`, also returning `window_count`, `gap_ms` and `distance_km`."""
    detected_df = rules.with_verdicts(
        rules.with_history_aggregates(df, config, order_by), config
    )
    travel_columns = rules.gap_ms().alias("gap_ms"), rules.distance_km().alias(
        "distance_km"
    )
    return detected_df.select(
        *df.columns, "detected_types", "window_count", *travel_columns
    )


def _build_feed_entries(raw_df: DataFrame, detected_df: DataFrame) -> DataFrame:
    def kind_column(name: str) -> Column:
        return F.lit(name).alias("kind")

    flagged_df = detected_df.filter(rules.any_fired()).withColumnsRenamed(
        {"seq": "msg_offset", "detected_types": "detected"}
    )
    alerts_df = flagged_df.select(
        "msg_offset",
        kind_column("detect"),
        "card_id",
        "detected",
        "window_count",
        "gap_ms",
    )
    errors_df = messages.get_rejected_payments(raw_df).filter(
        F.col("reason").isin(*_RULE_ERRORS)
    )
    return alerts_df.unionByName(
        errors_df.select("msg_offset", kind_column("rule_error"), "reason"),
        allowMissingColumns=True,
    )


def start_scoring(
    payments: DataFrame,
    output: str,
    run: Run,
    config: RuleConfig = RuleConfig(),
    alert_feed: str | None = None,
    snapshot: DataFrame | None = None,
    evidence: bool = False,
) -> StreamingQuery:
    """Write a scored record per payment to the `output` table, including history aggregates if `evidence` is set.

    The `alert_feed` table receives the card and triggered rules of every flagged row. It is derived from the
    written rows, so the two tables stay consistent. `snapshot` seeds a new query with card history.
    """
    spark = payments.sparkSession
    state_store = create_card_state_store(spark, run, config)
    output_table = VersionedTable(spark, output)
    if snapshot is not None:
        state_store.seed(card_state.history_rows(snapshot))
    # Unlike the rule results, the evidence columns use the previous location regardless of its age.
    lookback_ms = None if evidence else config.horizon_ms

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with state_store.extended(batch_df, batch_id, lookback_ms) as combined_df:
            output_table.append(
                (
                    _score_with_evidence(combined_df, config)
                    if evidence
                    else _score_new_rows(combined_df, config)
                ),
                batch_id,
            )
        if alert_feed:
            flagged_df = output_table.read_added(batch_id).filter("anomaly")
            feed_df = flagged_df.select(
                "seq", "card_id", F.col("detected_types").alias("detected")
            )
            VersionedTable(spark, alert_feed).append(feed_df, batch_id)

    return run.each_batch(
        rules.with_key_and_clock(payments),
        ARRIVAL_ORDER,
        process_batch,
        filter(None, [output, alert_feed]),
    )


def _score_new_rows(df: DataFrame, config: RuleConfig) -> DataFrame:
    return rules.to_scored_records(rules.detect(df, config).filter(IS_NEW))


def _score_with_evidence(df: DataFrame, config: RuleConfig) -> DataFrame:
    detected_df = _detect_with_evidence(df, config).filter(IS_NEW)
    return rules.to_scored_records(
        detected_df, "card_key", "window_count", "gap_ms", "distance_km"
    )


def start_event_time_scoring(
    payments: DataFrame, output: str, run: Run, config: RuleConfig = RuleConfig()
) -> StreamingQuery:
    """Score payments by event time without waiting for or dropping late data.

    A card's clock is its maximum event time so far, and a `late` payment is evaluated at that time.
    Sender clocks are not synchronized, so card state is never evicted.
    """
    spark = payments.sparkSession
    order_by = ("clock_ms", *ARRIVAL_ORDER)
    state_store = create_card_state_store(
        spark, replace(run, forget_after_ms=None), config, order_by
    )
    output_table = VersionedTable(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with state_store.recall(batch_df, batch_id) as state:
            combined_df = union_with_state(batch_df, state.past).withColumnRenamed(
                "clock_ms", "sent_ms"
            )
            row_count = run.rows_in_batch(spark) + state.past.count()
            slices = timeline.slices_for_sliding_window(
                combined_df, rules.CARD, ARRIVAL_ORDER, row_count
            )
            max_event_time = timeline.running_max(F.col("sent_ms"))
            scanned_df = timeline.scan(
                combined_df, rules.CARD, ARRIVAL_ORDER, slices, clock_ms=max_event_time
            )
            # A card's rows are stored contiguously, so filtering on this flag skips other cards' Parquet pages.
            with_clock_df = materialize(scanned_df.withColumn("is_hot", slices.is_hot))
            state.remember(with_clock_df.filter(IS_NEW))
        key_stats = timeline.KeyStats(
            row_count, F.col("is_hot") if slices else F.lit(False)
        )
        detected_df = rules.with_verdicts(
            rules.with_history_aggregates(with_clock_df, config, order_by, key_stats),
            config,
        ).filter(IS_NEW)
        is_late = (F.col("sent_ms") < F.col("clock_ms")).alias("late")
        output_table.append(
            detected_df.select(
                "seq", "card_key", "clock_ms", is_late, "window_count", "detected_types"
            ),
            batch_id,
        )

    input_df = rules.with_key_and_clock(payments, event_time()).select(
        *rules.JUDGED_COLUMNS, *ARRIVAL_ORDER
    )
    return run.each_batch(input_df, ARRIVAL_ORDER, process_batch, [output])


def start_quiet_alerts(
    payments: DataFrame, output: str, run: Run, config: RuleConfig = STRICT_RULES
) -> StreamingQuery:
    """Write only alerts outside their rule's cooldown period, each with the count of alerts suppressed before it."""
    spark = payments.sparkSession
    card_store = create_card_state_store(spark, run, config)
    output_table = VersionedTable(spark, output)
    # State holds the last emitted alert per card and rule. `weight` counts that alert plus those suppressed since.
    schema = "card_key string, rule string, clock_ms bigint, seq bigint, weight bigint"
    alert_store = KeyedStateStore(
        spark,
        run,
        "alerts",
        schema,
        cooldown.COOLDOWN_KEY,
        condense=_get_latest_per_chain,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with card_store.extended(batch_df, batch_id, config.horizon_ms) as combined_df:
            alerts_df = rules.alerts(rules.detect(combined_df, config).filter(IS_NEW))
            candidates_df = materialize(
                alerts_df.select(
                    *cooldown.COOLDOWN_KEY, *rules.CLOCK_ORDER, F.lit(1).alias("weight")
                )
            )
        with alert_store.recall(candidates_df, batch_id) as state:
            emitted_df = materialize(
                _aggregate_emitted_alerts(
                    union_with_state(candidates_df, _get_latest_per_chain(state.past)),
                    config,
                )
            )
            state.remember(emitted_df.filter(cooldown.cooldown_ms(config) > 0))
        output_table.append(_add_prior_suppressed_count(emitted_df), batch_id)

    input_df = rules.with_key_and_clock(payments).select(
        *rules.JUDGED_COLUMNS, *ARRIVAL_ORDER
    )
    return run.each_batch(input_df, ARRIVAL_ORDER, process_batch, [output])


def _aggregate_emitted_alerts(alerts_df: DataFrame, config: RuleConfig) -> DataFrame:
    """Return one row per emitted alert, summing its weight with the weights of the alerts it suppresses."""
    return (
        cooldown.apply_cooldown(alerts_df, config)
        .groupBy(*cooldown.COOLDOWN_KEY, F.col("covered_by").alias("seq"))
        .agg(
            F.min("clock_ms").alias("clock_ms"),
            F.sum("weight").alias("weight"),
            F.bool_and(IS_NEW).alias(IS_NEW),
        )
    )


def _add_prior_suppressed_count(emitted_df: DataFrame) -> DataFrame:
    lagged_df = timeline.scan(
        emitted_df,
        cooldown.COOLDOWN_KEY,
        rules.CLOCK_ORDER,
        covered=timeline.previous(F.col("weight")),
    )
    suppressed_count = F.coalesce(F.col("covered") - 1, F.lit(0)).alias(
        "suppressed_before"
    )
    return lagged_df.filter(IS_NEW).select(
        "seq",
        "rule",
        "card_key",
        F.col("clock_ms").alias("arrival_ts_ms"),
        suppressed_count,
    )
