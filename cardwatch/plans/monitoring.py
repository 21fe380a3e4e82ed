"""Jobs that compute dashboard data from scraped metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import panels, series
from cardwatch.plans import inputs


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cleaned samples of both stores' write counters by metric name and labels."""
    return panels.select_write_counters(inputs.samples(spark, data_dir))


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's per-second rate over the trailing minute, handling resets and missed scrapes."""
    return series.counter_rates(
        series.points(inputs.samples(spark, data_dir), series.is_counter())
    )


def scale_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the SQL store's statement latency gauge to ten-second steps, in milliseconds."""
    return panels.sql_statement_latency(inputs.samples(spark, data_dir))


def mean_write_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document store's mean write latency at ten-second steps, in milliseconds."""
    return panels.document_write_latency(inputs.samples(spark, data_dir))


def throughput_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document store writes per second and SQL store commits per second at ten-second steps."""
    return panels.throughput_panel(inputs.samples(spark, data_dir))


def latency_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both stores' write latency at ten-second steps, in milliseconds."""
    return panels.latency_panel(inputs.samples(spark, data_dir))


def compare_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two stores' throughput and latency for each minute."""
    return panels.compare_stores(inputs.samples(spark, data_dir))


def latency_load_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of latency on load for each store, to compare them at equal throughput."""
    return panels.latency_load_fit(inputs.samples(spark, data_dir))


def resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute mean and peak memory and CPU usage for each monitored job."""
    return panels.resource_usage(inputs.samples(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag, in messages, for the detector and each writer at every scrape."""
    return panels.consumer_lag(inputs.samples(spark, data_dir))


def scrape_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals when each monitored target was down or not scraped, to explain gaps in the panels."""
    return panels.scrape_outages(inputs.samples(spark, data_dir))
