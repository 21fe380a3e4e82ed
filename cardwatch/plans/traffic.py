"""Jobs that compute volume, delay and latency metrics from payment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import traffic
from cardwatch.plans import inputs


def store_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inserts per second for each minute from the stored rows."""
    return traffic.store_throughput(inputs.stored_transactions(spark, data_dir))


def stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency statistics for each stage from producer to detector to store."""
    return traffic.stage_latency(inputs.stored_transactions(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per stage and day, without sorting the store."""
    return traffic.approx_latency_percentiles(
        inputs.stored_transactions(spark, data_dir)
    )


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active cards, active users and alerted cards per hour, per day and overall."""
    return traffic.approx_active_cards(inputs.stored_transactions(spark, data_dir))


def heavy_hitter_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter card keys, which flood the frequency rule, without counting every card."""
    return traffic.heavy_hitter_cards(inputs.archive(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order arrivals to help choose watermark delays for streaming jobs."""
    return traffic.late_arrival_profile(inputs.archive(spark, data_dir))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per rule and hour, deduplicated by transaction."""
    return traffic.anomaly_counts(inputs.scored_log(spark, data_dir))


def write_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute backlog size and wait time of scored payments not yet written to the store."""
    return traffic.write_backlog(inputs.stored_transactions(spark, data_dir))
