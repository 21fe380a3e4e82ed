"""Suppress alerts per card and rule until the cooldown has elapsed since the last emitted alert.

An alert that follows a gap of at least the cooldown starts a new session and is always emitted, which resolves
most cards immediately. A busy card may have no such gap, so each emitted alert determines the next. To handle this,
every alert points to the first alert after its cooldown, and the emitted alerts are found by pointer jumping. Each
iteration doubles the pointers' reach, so a chain of n emitted alerts takes log2(n) fully distributed iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import FREQUENT, LOCATION_CHANGE, SECOND_MS, RuleConfig
from cardwatch.functions.times import saturating_add
from cardwatch.operators import timeline
from cardwatch.sources.folders import materialize

COOLDOWN_KEY = ("card_key", "rule")

_ALERT_KEY = [*COOLDOWN_KEY, "seq"]


def cooldown_ms(config: RuleConfig) -> Column:
    """Return the cooldown for the row's `rule` in milliseconds. Over-limit alerts have a cooldown of 0."""
    rule = F.col("rule")
    seconds = F.when(rule == FREQUENT, config.freq_cooldown_sec).when(
        rule == LOCATION_CHANGE, config.loc_cooldown_sec
    )
    return F.greatest(seconds, F.lit(0)).cast("bigint") * SECOND_MS


def apply_cooldown(alerts: DataFrame, config: RuleConfig = RuleConfig()) -> DataFrame:
    """Add an `emitted` flag and `covered_by`, the `seq` of the last emitted alert up to and including this one.

    `alerts` must have `card_key`, `rule`, `clock_ms` and `seq`. It is read three times, so materialize it first.
    """
    cooldown = cooldown_ms(config)
    cooldown_alerts = alerts.filter(cooldown > 0)
    emitted = _follow_pointers(
        _build_next_pointers(cooldown_alerts, cooldown)
    ).withColumn("emitted", F.lit(True))
    last_emitted = timeline.running_max(
        F.when(F.col("emitted"), F.struct("clock_ms", "seq"))
    )
    marked = materialize(cooldown_alerts.join(emitted, _ALERT_KEY, "left"))
    return (
        timeline.scan(marked, COOLDOWN_KEY, ["clock_ms", "seq"], covering=last_emitted)
        .select(*alerts.columns, F.col("covering.seq").alias("covered_by"))
        .unionByName(
            alerts.filter(cooldown == 0).withColumn("covered_by", F.col("seq"))
        )
        .withColumn("emitted", F.col("covered_by") == F.col("seq"))
    )


def _build_next_pointers(alerts: DataFrame, cooldown: Column) -> DataFrame:
    """Mark session starts as `emitted` and point `next` to the session's first alert after each cooldown."""
    # Only the first alert in each millisecond can be emitted. Deduplicating also bounds each alert's in-degree.
    deduplicated = materialize(
        alerts.groupBy(*COOLDOWN_KEY, "clock_ms").agg(F.min("seq").alias("seq"))
    )
    # Explode each alert into cooldown start and end events. At equal timestamps, ends sort before starts.
    is_start = F.col("starts")
    clock = F.col("clock_ms")
    events = deduplicated.withColumn("starts", F.explode(F.lit([False, True])))
    scanned = timeline.scan(
        events.withColumn(
            "time", F.when(is_start, clock).otherwise(saturating_add(clock, cooldown))
        ),
        COOLDOWN_KEY,
        ["time", "starts"],
        last_ms=timeline.previous(F.when(is_start, clock)),
        ahead=timeline.upcoming(
            F.when(is_start, F.struct("clock_ms", "seq")), inclusive=True
        ),
    )
    in_gap = F.coalesce(
        F.try_subtract("ahead.clock_ms", "last_ms") >= cooldown, F.lit(True)
    )
    next_seq = F.max(F.when(~is_start & ~in_gap, F.col("ahead.seq"))).alias("next")
    return materialize(
        scanned.groupBy(*_ALERT_KEY).agg(
            F.bool_or(is_start & in_gap).alias("emitted"), next_seq
        )
    )


def _follow_pointers(pointers: DataFrame) -> DataFrame:
    """Return the keys of the emitted alerts and all alerts reachable from them, using pointer jumping."""
    emitted = pointers.filter("emitted").select(_ALERT_KEY)
    while not (frontier := pointers.filter("emitted and next is not null")).isEmpty():
        emitted = emitted.union(frontier.select(*COOLDOWN_KEY, "next"))
        edges = pointers.filter("next is not null")
        targets = edges.groupBy(*COOLDOWN_KEY, F.col("next").alias("seq")).agg(
            F.bool_or("emitted").alias("reached")
        )
        # Prune unemitted alerts with no incoming pointer, since they can never be emitted.
        candidates = edges.join(targets, _ALERT_KEY, "left").filter(
            "emitted or reached is not null"
        )
        hops = edges.select(
            *COOLDOWN_KEY, F.col("seq").alias("next"), F.col("next").alias("beyond")
        )
        is_emitted = (F.col("emitted") | F.col("reached")).alias("emitted")
        doubled = candidates.join(hops, [*COOLDOWN_KEY, "next"]).select(
            *_ALERT_KEY, is_emitted, F.col("beyond").alias("next")
        )
        pointers = materialize(doubled)
    return emitted
