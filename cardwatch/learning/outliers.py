"""Rank payments by an unsupervised outlier score.

The model is the empirical upper tail of each feature, as in Li et al., "ECOD: Unsupervised Outlier Detection
Using Empirical Cumulative Distribution Functions" (2022). A payment's score combines the surprisal (negative
log upper-tail probability) of each of its features. Fitting is a single exact count, so it is deterministic.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.learning.features import build_batch_features
from cardwatch.operators import timeline
from cardwatch.sources.folders import materialize

# Amount, velocity and location features, each mapped to its smallest meaningful difference.
RESOLUTIONS = {
    "amount": 1.0,
    "share_of_limit": 0.001,
    "recent_payments": 1.0,
    "travel_km": 1.0,
    "from_home_km": 1.0,
}

_NUM_BINS = 256
_BINS_PER_DOUBLING = 6


def _bin_index(feature: str) -> Column:
    scaled_value = F.greatest(F.col(feature) / RESOLUTIONS[feature], F.lit(0.0))
    return F.least(
        F.log2(1 + scaled_value) * _BINS_PER_DOUBLING, F.lit(_NUM_BINS - 1)
    ).cast("int")


def fit_tail_surprisals(features_df: DataFrame) -> dict[str, list[float]]:
    """Return, for each feature and bin, the negative log of the fraction of payments in that bin or above."""
    counts = np.zeros((len(RESOLUTIONS), _NUM_BINS))
    binned_df = features_df.select(
        F.posexplode(F.array(*map(_bin_index, RESOLUTIONS))).alias("feature", "bin")
    )
    for feature, bin_index, count in (
        binned_df.groupBy("feature", "bin").count().collect()
    ):
        counts[feature, bin_index] = count
    tail_counts = counts[:, ::-1].cumsum(axis=1)[:, ::-1] + 1
    return dict(zip(RESOLUTIONS, np.log(tail_counts[:, :1] / tail_counts).tolist()))


def outlier_score(model: dict[str, list[float]]) -> Column:
    """Return the L2 norm of the surprisals. Squaring lets one extreme feature outweigh several mildly unusual ones."""
    return F.sqrt(
        sum(
            F.get(F.lit(np.square(surprisals)), _bin_index(feature))
            for feature, surprisals in model.items()
        )
    )


def detect_outliers(
    payments: DataFrame, cards: DataFrame, rows_per_outlier: int = 20
) -> DataFrame:
    """Return each payment's `score`, with `outlier` true for the top `1 / rows_per_outlier` of all payments."""
    features_df = materialize(
        build_batch_features(payments, cards).select("seq", "labelled", *RESOLUTIONS)
    )
    num_outliers = -(-features_df.count() // rows_per_outlier)
    scored_df = features_df.select(
        "seq",
        "labelled",
        outlier_score(fit_tail_surprisals(features_df)).alias("score"),
    )
    sortable_df = scored_df.withColumn("descent", -F.col("score"))
    ranked_df = timeline.scan(
        sortable_df, [], ["descent", "seq"], rank=timeline.row_number()
    )
    return ranked_df.select(
        *scored_df.columns, (F.col("rank") <= num_outliers).alias("outlier")
    )
