"""Jobs that support alert investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import networks, places, review
from cardwatch.plans import inputs


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's stored alerts into cases based on the time gap between alerts."""
    return review.alert_cases(inputs.stored_transactions(spark, data_dir))


def alert_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored alert with the card's activity over the preceding 24 hours."""
    return review.alert_card_history(inputs.stored_transactions(spark, data_dir))


def card_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk summary for each card, including unused and unregistered cards."""
    return review.card_risk_profile(
        inputs.stored_transactions(spark, data_dir), inputs.cards(spark, data_dir)
    )


def top_alerted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily review queue of the top ten users by total flagged amount."""
    return review.top_alerted_users(inputs.stored_transactions(spark, data_dir))


def linked_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of cards that share users, to trace a confirmed anomaly to all related cards."""
    return networks.linked_card_groups(inputs.archive(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate alert rates over the card-user graph to rank cards by indirect risk."""
    return networks.risk_propagation(inputs.stored_transactions(spark, data_dir))


def alert_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high alert density into hotspots."""
    return places.alert_hotspots(inputs.stored_transactions(spark, data_dir))


def estimate_card_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each card's home location from its payments, to backfill or validate the registry."""
    return places.estimate_card_homes(inputs.archive(spark, data_dir))
