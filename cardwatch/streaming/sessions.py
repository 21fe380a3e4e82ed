"""Sessionize bursts of payments per card, reporting each burst once instead of alerting on every payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.config import RuleConfig
from cardwatch.functions.numbers import MONEY_TYPE, to_money
from cardwatch.operators import rules, timeline
from cardwatch.operators.slices import Slices
from cardwatch.operators.upserts import keep_latest_by_key
from cardwatch.schemas import ARRIVAL_ORDER
from cardwatch.sources.folders import materialize
from cardwatch.sources.versioned import VersionedTable
from cardwatch.streaming.memory import IS_NEW, KeyedStateStore, union_with_state
from cardwatch.streaming.queries import Run

_get_latest_session = keep_latest_by_key(rules.CARD, ["clock_ms", "transactions"])


def _create_session_state_store(spark: SparkSession, run: Run) -> KeyedStateStore:
    schema = f"card_key string, clock_ms bigint, start_ms bigint, transactions bigint, total {MONEY_TYPE}"
    return KeyedStateStore(
        spark, run, "sessions", schema, rules.CARD, _get_latest_session
    )


def start_burst_sessions(
    payments: DataFrame, output: str, run: Run, config: RuleConfig = RuleConfig()
) -> StreamingQuery:
    """Write each burst session once the same card's next payment closes it, however far that card lags behind others.

    The frequency rule's window is the maximum gap within a session, and its threshold is the minimum payment count.
    """
    spark = payments.sparkSession
    state_store = _create_session_state_store(spark, run)
    output_table = VersionedTable(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions_df = batch_df.groupBy(
            *rules.CARD, "clock_ms", F.col("clock_ms").alias("start_ms")
        ).agg(
            F.count("*").alias("transactions"),
            F.sum(to_money(F.col("transaction_value"))).alias("total"),
        )
        with state_store.recall(batch_df, batch_id) as state:
            sessions_df = _merge_sessions(
                materialize(
                    union_with_state(
                        partial_sessions_df, _get_latest_session(state.past)
                    )
                ),
                config,
            )
            next_start_ms = timeline.upcoming(F.col("start_ms"))
            sessions_df = materialize(
                timeline.scan(
                    sessions_df, rules.CARD, ["start_ms"], next_start_ms=next_start_ms
                )
            )
            state.remember(sessions_df.filter("next_start_ms is null"))
        output_table.append(
            _filter_burst_sessions(
                sessions_df.filter("next_start_ms is not null"), config
            ),
            batch_id,
        )

    input_df = rules.with_key_and_clock(payments).select(
        *rules.CARD, "clock_ms", "transaction_value", *ARRIVAL_ORDER
    )
    return run.each_batch(input_df, ARRIVAL_ORDER, process_batch, [output])


def read_burst_sessions(
    spark: SparkSession, output: str, run: Run, config: RuleConfig = RuleConfig()
) -> DataFrame:
    """Return all burst sessions of a stopped query: closed ones from its output and open ones from its state."""
    return (
        VersionedTable(spark, output)
        .read()
        .union(
            _filter_burst_sessions(
                _create_session_state_store(spark, run).read(), config
            )
        )
    )


def _merge_sessions(partial_sessions_df: DataFrame, config: RuleConfig) -> DataFrame:
    """Merge partial sessions, each spanning `start_ms` to `clock_ms`, that are at most one frequency window apart."""
    order_by = ["clock_ms", IS_NEW]
    slices = Slices(partial_sessions_df, rules.CARD, order_by)
    previous_end_ms = timeline.previous(F.col("clock_ms"))
    lagged_df = materialize(
        timeline.scan(
            partial_sessions_df, rules.CARD, order_by, slices, last_ms=previous_end_ms
        )
    )
    is_same_session = (
        F.try_subtract("start_ms", "last_ms") <= config.freq_window_ms
    ).eqNullSafe(True)
    session_start_ms = timeline.running_max(F.when(~is_same_session, F.col("start_ms")))
    by_session = timeline.scan(
        lagged_df, rules.CARD, order_by, slices, start_ms=session_start_ms
    ).groupBy(*rules.CARD, "start_ms")
    totals = (F.sum(name).alias(name) for name in ("transactions", "total"))
    return materialize(by_session.agg(F.max("clock_ms").alias("clock_ms"), *totals))


def _filter_burst_sessions(sessions_df: DataFrame, config: RuleConfig) -> DataFrame:
    return sessions_df.filter(F.col("transactions") >= config.freq_threshold).select(
        "card_key",
        "start_ms",
        F.col("clock_ms").alias("end_ms"),
        "transactions",
        F.col("total").cast("double").alias("total_value"),
    )
