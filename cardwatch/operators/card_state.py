"""Per-card state required by the rules: the latest window of payments and the last known location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import RuleConfig
from cardwatch.functions.geo import has_finite_coordinates, position
from cardwatch.functions.times import saturating_add
from cardwatch.operators import rules, timeline


def _filter_with_window_flag(
    df: DataFrame, config: RuleConfig, order_cols: Sequence[str]
) -> DataFrame:
    has_location = has_finite_coordinates(F.col("location"))
    scanned = timeline.scan(
        df,
        rules.CARD,
        order_cols,
        last_clock_ms=timeline.running_max(F.col("clock_ms")).reversed(),
        located_later=timeline.upcoming(F.when(has_location, True)),
    )
    in_window = saturating_add(F.col("clock_ms"), config.freq_window_ms) >= F.col(
        "last_clock_ms"
    )
    is_last_location = has_location & F.col("located_later").isNull()
    return scanned.withColumn("in_window", in_window).filter(
        F.col("in_window") | is_last_location
    )


def prune_history(
    df: DataFrame, config: RuleConfig, order_cols: Sequence[str] = rules.CLOCK_ORDER
) -> DataFrame:
    """Keep only rows that can affect how a later payment is scored. Requires `card_key` and `clock_ms`."""
    return _filter_with_window_flag(df, config, order_cols).select(*df.columns)


def snapshot(payments: DataFrame, config: RuleConfig = RuleConfig()) -> DataFrame:
    """Build one state row per card, from which a detector can resume without replaying the payments."""
    order_cols = rules.CLOCK_ORDER
    location_record = F.when(
        has_finite_coordinates(F.col("location")), F.struct(*order_cols, "location")
    )
    return (
        _filter_with_window_flag(rules.with_key_and_clock(payments), config, order_cols)
        .groupBy("card_key")
        .agg(
            F.max(F.struct(*order_cols)).alias("last"),
            F.sort_array(
                F.collect_list(F.when(F.col("in_window"), F.col("clock_ms")))
            ).alias("recent_times"),
            F.max(location_record).alias("place"),
        )
        .select(
            "card_key",
            F.col("last.seq").alias("last_seq"),
            "last.clock_ms",
            "recent_times",
            F.col("place.location.latitude").alias("last_latitude"),
            F.col("place.location.longitude").alias("last_longitude"),
            F.col("place.clock_ms").alias("last_located_ms"),
        )
    )


def history_rows(card_states: DataFrame) -> DataFrame:
    """Expand a `snapshot` into placeholder payment rows with `clock_ms` timestamps and null amounts."""
    located_ms = F.col("last_located_ms")
    recent_times = F.col("recent_times")
    times = F.when(
        located_ms < recent_times[0], F.array_prepend(recent_times, located_ms)
    ).otherwise(recent_times)
    is_last_location = F.col("index") == F.col("located_index")
    return (
        card_states.withColumn("times", times)
        .withColumn("first_seq", F.col("last_seq") - F.size("times") + 1)
        .withColumn("located_index", F.array_position("times", located_ms) - 1)
        .select("*", F.posexplode("times").alias("index", "time_ms"))
        .select(
            "card_key",
            F.col("time_ms").alias("clock_ms"),
            (F.col("first_seq") + F.col("index")).alias("seq"),
            F.when(
                is_last_location,
                position(F.col("last_latitude"), F.col("last_longitude")),
            ).alias("location"),
            F.lit(None).cast("double").alias("transaction_value"),
        )
    )
