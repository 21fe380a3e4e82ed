"""Jobs that enrich the archive, or alter it to test the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.payments import flatten_column_names
from cardwatch.operators import injection, registry
from cardwatch.plans import inputs
from cardwatch.schemas import PAYMENT_COLUMNS
from cardwatch.sources.folders import new_work_path
from cardwatch.sources.versioned import publish

_PLANTED = flatten_column_names(
    ["seq", "added_no", "transaction_id", "arrival_ts_ms", *PAYMENT_COLUMNS[1:]]
)


def enrich_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich payments with the card's owner, home location, registered limit and the distance from home."""
    registry_columns = [
        "known_card",
        "owner_id",
        "home_latitude",
        "home_longitude",
        "card_limit",
        "home_distance_km",
    ]
    enriched = registry.enrich_cards(
        inputs.archive(spark, data_dir), inputs.cards(spark, data_dir)
    )
    return enriched.select("seq", "card_id", "user_id", *registry_columns)


def haversine_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's great-circle distance from its card's registered home."""
    return enrich_cards(spark, data_dir).select("seq", "home_distance_km")


def normalize_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the archive's coordinates by clamping latitudes and wrapping longitudes."""
    return injection.normalize_coordinates(inputs.archive(spark, data_dir)).select(
        "seq", "location.*", "changed"
    )


def jitter_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add deterministic Gaussian noise to the archive's coordinates to test the location rule's sensitivity."""
    jittered = injection.jitter_coordinates(inputs.archive(spark, data_dir))
    return jittered.select("seq", "located", "lat_noise", "lon_noise", "location.*")


def inject_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject labelled over-limit amounts into the archive."""
    injected = injection.inject_high_value(
        inputs.archive(spark, data_dir)
    ).withColumnRenamed("raised", "injected")
    columns = [
        "seq",
        "transaction_id",
        "card_id",
        "spending_limit",
        "transaction_value",
        "anomaly",
        "injected",
    ]
    return injected.select(*columns)


def inject_location_jump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject labelled long-distance location jumps into the archive, each just after a real payment."""
    return injection.inject_location_jump(inputs.archive(spark, data_dir)).select(
        *_PLANTED
    )


def inject_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject payment bursts into the archive, labelling only the first payment of each."""
    return injection.inject_burst(inputs.archive(spark, data_dir)).select(*_PLANTED)


def inject_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject all three anomaly patterns into the archive and write the result as a table that can be scored."""
    injected = injection.reassign_seq(
        injection.inject_anomalies(inputs.archive(spark, data_dir))
    )
    published = publish(injected, new_work_path(spark, "planted"))
    return published.withColumn("seq", published["parent_seq"]).select(
        *_PLANTED, "pattern", "raised"
    )
