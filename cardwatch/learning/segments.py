"""Cluster cards by transaction frequency, average amount and amount variability."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.payments import is_card_spend
from cardwatch.sources.folders import materialize

PROFILE_FEATURES = ("log_rows", "mean_log_value", "sd_log_value")

# A standard deviation below this is floating-point error in a constant feature.
_MIN_STDDEV = 1e-9


def build_spending_profiles(payments: DataFrame, min_payments: int = 5) -> DataFrame:
    log_value = F.log("transaction_value")
    return (
        payments.filter(is_card_spend())
        .groupBy("card_id")
        .agg(
            F.count("*").alias("rows"),
            F.avg(log_value).alias("mean"),
            F.stddev_pop(log_value).alias("spread"),
        )
        .filter(F.col("rows") >= min_payments)
        .select("card_id", F.log("rows"), "mean", "spread")
        .toDF("card_id", *PROFILE_FEATURES)
    )


def cluster_cards(
    payments: DataFrame, num_clusters: int = 4, num_runs: int = 4, seed: int = 42
) -> DataFrame:
    """Return each card's profile and `segment`, using the lowest-cost k-means run on the standardized profiles."""
    profiles = materialize(build_spending_profiles(payments))
    stat_exprs = (F.array(F.avg(name), F.stddev_pop(name)) for name in PROFILE_FEATURES)
    num_cards, *feature_stats = profiles.agg(F.count("*"), *stat_exprs).first()
    if not num_cards or all(stddev <= _MIN_STDDEV for _, stddev in feature_stats):
        return profiles.withColumn("segment", F.lit(0))

    def standardize(name: str, mean: float, stddev: float) -> Column:
        return (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)

    scaled = F.array(
        *(
            standardize(name, *stats)
            for name, stats in zip(PROFILE_FEATURES, feature_stats)
        )
    )
    features_df = profiles.withColumn("features", array_to_vector(scaled))

    def fit_kmeans(run: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            seed=seed + run,
            maxIter=40,
            tol=0.005,
            predictionCol="segment",
        ).fit(features_df)

    with ThreadPoolExecutor(num_runs) as pool:
        best_model = min(
            pool.map(fit_kmeans, range(num_runs)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(features_df).drop("features")
