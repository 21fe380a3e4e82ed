"""Time series operators for monitoring samples: filtering, deduplication, counter rates and gauge resampling.

*Points* are cleaned samples: `ts_ms`, `value`, and other columns that form the series key. A series is never
processed as a whole. It is partitioned into time blocks, and each point is replicated to every block it affects.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwatch.config import MINUTE_MS, SECOND_MS
from cardwatch.functions.numbers import is_finite
from cardwatch.functions.times import ceil_to, floor_to

STEP_MS = 10 * SECOND_MS
RATE_WINDOW_MS = MINUTE_MS
LOOKBACK_MS = 5 * MINUTE_MS
COUNTER_SUFFIXES = ("_total", "_ops", "_latency", "_commit")

_BLOCK_MS = 20 * MINUTE_MS


def label(name: str) -> Column:
    return F.try_element_at("labels", F.lit(name))


def series_name(labels: Column) -> Column:
    """Format labels as comma-separated `name=value` pairs, sorted by name. Labels with null values are omitted."""
    entries = F.sort_array(F.map_entries(labels))
    return F.array_join(
        F.transform(
            entries, lambda entry: F.concat(entry["key"], F.lit("="), entry["value"])
        ),
        ",",
    )


def matches_series(*metrics: str, **labels: str) -> Column:
    """Check whether a sample belongs to one of the metrics and has all the given labels."""
    matches = F.col("metric").isin(*metrics)
    for name, value in labels.items():
        matches &= label(name) == value
    return matches


def is_counter() -> Column:
    return functools.reduce(
        operator.or_, map(F.col("metric").endswith, COUNTER_SUFFIXES)
    )


def points(samples: DataFrame, condition: Column, **extra_columns: Column) -> DataFrame:
    """Return finite samples matching `condition`, deduplicated to the maximum value per series and timestamp.

    `extra_columns` are additional columns derived from the metric and its labels.
    """
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    finite_samples = samples.filter(condition & is_finite(F.col("value")))
    series = series_name(F.col("labels")).alias("series")
    return deduplicate_samples(
        finite_samples.select("metric", series, *aliased_columns, "ts_ms", "value")
    )


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    return samples.groupBy(*_series_key_columns(samples), "ts_ms").agg(
        F.max("value").alias("value")
    )


def counter_rates(counters: DataFrame) -> DataFrame:
    """Compute the per-second `rate` over the minute ending at each `step_ms`, for windows with at least two `samples`.

    A counter decrease is treated as a reset to zero. The increase is extrapolated from the first and last samples
    to the window boundaries, but by only half an interval where the series starts or ends, and never below zero.
    """
    key_columns = _series_key_columns(counters)
    ts = F.col("ts_ms")
    value = F.col("value")
    blocks, block_window = _replicate_to_blocks(counters, RATE_WINDOW_MS)
    previous_value = F.lag(value).over(block_window)
    window_start = F.col("step_ms") - RATE_WINDOW_MS
    window_stats = (
        blocks.withColumn(
            "rise",
            F.when(value < previous_value, value).otherwise(value - previous_value),
        )
        .withColumn("rise_from_ms", F.lag(ts).over(block_window))
        .withColumn("step_ms", _explode_steps_until(ts + RATE_WINDOW_MS))
        .groupBy(*key_columns, "block_ms", "step_ms")
        .agg(
            F.count("*").alias("samples"),
            F.sum(F.when(F.col("rise_from_ms") > window_start, F.col("rise"))).alias(
                "increase"
            ),
            F.min(ts).alias("first_ms"),
            F.max(ts).alias("last_ms"),
            F.min_by(value, ts).alias("first_value"),
        )
        .filter(F.col("samples") >= 2)
    )
    increase = F.col("increase")
    first_value = F.col("first_value")
    span_ms = F.col("last_ms") - F.col("first_ms")
    num_intervals = F.col("samples") - 1

    def limit_extrapolation(gap_ms: Column) -> Column:
        """Return the gap, or half the mean sample interval if the gap is at least 1.1 times that interval."""
        return F.when(
            10 * gap_ms * num_intervals >= 11 * span_ms, span_ms / num_intervals / 2
        ).otherwise(gap_ms)

    time_to_zero_ms = F.when(
        (increase > 0) & (first_value >= 0), span_ms * first_value / increase
    )
    start_extension_ms = F.least(
        limit_extrapolation(F.col("first_ms") - window_start), time_to_zero_ms
    )
    extrapolated_span_ms = (
        span_ms
        + start_extension_ms
        + limit_extrapolation(F.col("step_ms") - F.col("last_ms"))
    )
    rate = increase * extrapolated_span_ms / span_ms / (RATE_WINDOW_MS / SECOND_MS)
    return window_stats.select(*key_columns, "step_ms", "samples", rate.alias("rate"))


def gauge_values(gauges: DataFrame) -> DataFrame:
    """Forward-fill the latest `value` to each `step_ms` while it is less than five minutes old."""
    blocks, block_window = _replicate_to_blocks(gauges, LOOKBACK_MS)
    return (
        blocks.withColumn(
            "until_ms",
            F.least(F.lead("ts_ms").over(block_window), F.col("ts_ms") + LOOKBACK_MS),
        )
        .withColumn("step_ms", _explode_steps_until(F.col("until_ms")))
        .select(*_series_key_columns(gauges), "step_ms", "value")
    )


def _series_key_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in ("ts_ms", "value")]


def _replicate_to_blocks(
    df: DataFrame, lookback_ms: int
) -> tuple[DataFrame, WindowSpec]:
    """Replicate each point to every block within `lookback_ms` after it. Also return a window per series and block."""
    ts = F.col("ts_ms")
    block_starts = F.sequence(
        floor_to(ts, _BLOCK_MS),
        floor_to(ts + lookback_ms - 1, _BLOCK_MS),
        F.lit(_BLOCK_MS),
    )
    block_window = Window.partitionBy("block_ms", *_series_key_columns(df)).orderBy(ts)
    return df.withColumn("block_ms", F.explode(block_starts)), block_window


def _explode_steps_until(end_ms: Column) -> Column:
    """Generate one row per step in the point's block, from `ts_ms` (inclusive) to `end_ms` (exclusive)."""
    start_ms = F.greatest(ceil_to(F.col("ts_ms"), STEP_MS), F.col("block_ms"))
    stop_ms = F.least(end_ms, F.col("block_ms") + _BLOCK_MS) - 1
    return F.explode(
        F.when(start_ms <= stop_ms, F.sequence(start_ms, stop_ms, F.lit(STEP_MS)))
    )
