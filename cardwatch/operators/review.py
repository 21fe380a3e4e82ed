"""Group and summarize stored alerts for fraud investigators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import DAY_MS, MINUTE_MS
from cardwatch.functions.confusion import is_flagged, is_labelled
from cardwatch.functions.numbers import finite_or_null, to_money
from cardwatch.functions.payments import card_key, ingest_ms, is_non_empty
from cardwatch.functions.times import floor_to, utc_date
from cardwatch.operators import timeline


def _decimal_amount() -> Column:
    return to_money(F.col("transaction_value"))


def alert_cases(
    stored_records: DataFrame, max_gap_ms: int = 15 * MINUTE_MS
) -> DataFrame:
    """Sessionize each card's alerts into cases, starting a new case after a gap longer than `max_gap_ms`.

    Alerts in the same `max_gap_ms` time bucket always belong to the same case. Each bucket is therefore
    pre-aggregated before the shuffle, and the window sees one row per bucket regardless of a card's alert volume.
    """
    event_ms = F.coalesce("producer_ts_ms", ingest_ms())
    buckets = (
        stored_records.filter("anomaly")
        .groupBy(
            card_key().alias("card_key"),
            floor_to(event_ms, max_gap_ms).alias("period_ms"),
        )
        .agg(
            F.min(F.struct(event_ms.alias("start_ms"), "transaction_id")).alias(
                "first"
            ),
            F.max(event_ms).alias("end_ms"),
            F.count("*").alias("alerts"),
            F.count_if(is_labelled()).alias("confirmed"),
            F.sum(_decimal_amount()).alias("total_value"),
        )
    )
    card_window = Window.partitionBy("card_key").orderBy("period_ms")
    is_same_case = (
        F.try_subtract("first.start_ms", F.lag("end_ms").over(card_window))
        <= max_gap_ms
    )
    return (
        buckets.withColumn("opens", F.when(is_same_case, 0).otherwise(1))
        .withColumn("case_no", F.sum("opens").over(card_window))
        .groupBy("card_key", "case_no")
        .agg(
            F.min("first")["start_ms"].alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.min("first")["transaction_id"].alias("first_transaction_id"),
            F.sum("alerts").alias("alerts"),
            F.sum("confirmed").alias("confirmed"),
            F.sum("total_value").cast("double").alias("total_value"),
        )
        .drop("case_no")
    )


def alert_card_history(
    stored_records: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """For each alert, summarize the card's records ingested strictly before it and within `lookback_ms`.

    Records enter a sliding window one microsecond after ingestion, and each alert adds a query row that only reads it.
    A maximum cannot be retracted when a record expires. The window overlaps at most two time buckets of its own length,
    so its maximum combines the current bucket's running maximum with that of the previous bucket's unexpired records.
    """
    window_us = lookback_ms * 1000
    ingest_us = F.unix_micros("ingest_ts")
    is_query = F.col("is_query")
    events = (
        stored_records.filter(F.col("card_id").isNotNull())
        .withColumn(
            "is_query",
            F.explode(
                F.when(is_flagged(), F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .withColumn("time_us", F.when(is_query, ingest_us).otherwise(ingest_us + 1))
    )
    bucket = floor_to(F.col("time_us"), window_us)
    amount = finite_or_null(F.col("transaction_value"))

    def rolling_sum(value: Column) -> timeline.Fold:
        return timeline.window_sum(F.when(is_query, 0).otherwise(value))

    def key_amount_by(bucket_key: Column) -> Column:
        return F.when(
            ~is_query & amount.isNotNull(),
            F.struct(bucket_key.alias("period"), amount.alias("amount")),
        )

    history = timeline.scan_sliding_window(
        events,
        ["card_id"],
        ["time_us", "is_query", "transaction_id"],
        window_us - 1,
        prior_rows=rolling_sum(F.lit(1)),
        prior_alerts=rolling_sum(is_flagged().cast("int")),
        prior_value=rolling_sum(_decimal_amount()),
        entered=timeline.running_max(key_amount_by(bucket)),
        staying=timeline.remaining_max(key_amount_by(-bucket)),
        last_id=timeline.previous(F.when(~is_query, F.col("transaction_id"))),
    )
    prior_max = F.greatest(
        F.when(F.col("entered.period") == bucket, F.col("entered.amount")),
        F.when(-F.col("staying.period") < bucket, F.col("staying.amount")),
    )
    return history.filter(is_query).select(
        "transaction_id",
        "card_id",
        "ingest_ts",
        "prior_rows",
        "prior_alerts",
        F.col("prior_value").cast("double"),
        prior_max.alias("prior_max"),
        F.when(F.col("prior_rows") > 0, F.col("last_id")).alias("previous_id"),
    )


def card_risk_profile(stored_records: DataFrame, cards: DataFrame) -> DataFrame:
    """Return one risk summary for every card that is registered, has transactions, or both."""
    is_alert = is_flagged()
    aggregations = {
        "transactions": F.count("*"),
        "users": F.count_distinct("user_id"),
        "alerts": F.count_if(is_alert),
        "confirmed": F.count_if(is_alert & is_labelled()),
        "missed": F.count_if(~is_alert & is_labelled()),
        "alert_value": F.sum(F.when(is_alert, _decimal_amount())).cast("double"),
    }
    card_stats = (
        stored_records.filter(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            *(expr.alias(name) for name, expr in aggregations.items()),
            F.max(F.when(is_alert, F.col("ingest_ts"))).alias("last_alert_ts"),
        )
    )
    registry = cards.select(
        "card_id", F.lit(True).alias("registered"), F.col("user_id").alias("owner_id")
    )
    return registry.join(card_stats, "card_id", "full").select(
        "card_id",
        F.col("registered").isNotNull().alias("registered"),
        "owner_id",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in aggregations),
        (card_stats["alerts"] / card_stats["transactions"]).alias("alert_rate"),
        "last_alert_ts",
    )


def top_alerted_users(stored_records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` users by total flagged amount. Each task shuffles only its local top N for ranking."""
    rank_window = Window.partitionBy("day").orderBy(F.desc("alert_value"), "user_id")
    return (
        stored_records.filter(F.col("anomaly") & is_non_empty("user_id"))
        .groupBy(utc_date(ingest_ms()).alias("day"), "user_id")
        .agg(
            F.count("*").alias("alerts"),
            F.count_distinct("card_id").alias("cards"),
            F.sum(_decimal_amount()).alias("alert_value"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "day",
            "place",
            "user_id",
            "alerts",
            "cards",
            F.col("alert_value").cast("double"),
        )
    )
