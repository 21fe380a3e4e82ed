"""Readers for the input tables, each stored as NAME.parquet in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.tables import load, stream_table


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str = "card_transactions"
) -> DataFrame:
    """Read a table as a stream, using the same source as the CLI."""
    return stream_table(spark, f"{data_dir}/{table_name}.parquet", table_name)


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed payment archive, one row per delivery."""
    return load(spark, data_dir, "card_transactions")


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw messages from the input topic."""
    return load(spark, data_dir, "transaction_messages")


def scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw messages from the scored topic."""
    return load(spark, data_dir, "scored_messages")


def scored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed log of scored rows sent to the store writer."""
    return load(spark, data_dir, "scored_transactions")


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction store, one row per transaction ID."""
    return load(spark, data_dir, "stored_transactions")


def cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the card registry."""
    return load(spark, data_dir, "cards")


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scraped metric samples."""
    return load(spark, data_dir, "metric_samples")


def rule_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the detector's candidate rule settings."""
    return load(spark, data_dir, "rule_settings")
