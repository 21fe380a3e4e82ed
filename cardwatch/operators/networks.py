"""Graph analysis of cards linked by shared users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import UNKNOWN_CARD
from cardwatch.functions.payments import is_non_empty
from cardwatch.operators.components import connected_components
from cardwatch.operators.joins import (
    SALT,
    add_salt,
    salt_count_per_key,
    join_skewed,
    replicate_per_salt,
)
from cardwatch.sources.folders import materialize

# Node ID prefixes distinguish cards from users. Cards sort first, so a component's minimum node is a card.
_CARD_TAG, _USER_TAG = "c", "u"
_ITERATIONS_PER_STAGE = 2


def _has_valid_card_id() -> Column:
    return is_non_empty("card_id") & (F.col("card_id") != UNKNOWN_CARD)


def linked_card_groups(payments: DataFrame) -> DataFrame:
    """Return each card with the ID and summary counts of its connected component in the card-user graph."""
    card_node = F.concat(F.lit(_CARD_TAG), "card_id").alias("card")
    user_node = F.when(
        is_non_empty("user_id"), F.concat(F.lit(_USER_TAG), "user_id")
    ).alias("user")
    edges = materialize(
        payments.filter(_has_valid_card_id())
        .groupBy(card_node, user_node)
        .agg(F.count("anomaly").alias("labelled"))
    )
    components = connected_components(edges.select("card", "user").dropna())

    cards = (
        edges.groupBy(F.col("card").alias("node"))
        .agg(F.sum("labelled").alias("labelled"))
        .join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    is_card = F.col("node").startswith(_CARD_TAG)
    group_stats = (
        cards.unionByName(components.filter(~is_card), allowMissingColumns=True)
        .groupBy("root")
        .agg(
            F.count_if(is_card).alias("group_cards"),
            F.count_if(~is_card).alias("group_users"),
            F.sum("labelled").alias("group_labelled"),
        )
    )
    return join_skewed(cards, group_stats, ["root"]).select(
        F.substr("node", F.lit(2)).alias("card_id"),
        F.substr("root", F.lit(2)).alias("group_id"),
        "group_cards",
        "group_users",
        "group_labelled",
    )


def risk_propagation(
    stored_records: DataFrame, num_iterations: int = 10, base_weight: float = 0.5
) -> DataFrame:
    """Propagate each card's alert rate (`base_risk`) to other cards through shared users.

    Each iteration sets a user's risk to the mean risk of their cards, then blends each card's base risk with
    the mean risk of its users. Both means are weighted by payment count.
    """
    edges = materialize(
        stored_records.filter(_has_valid_card_id() & is_non_empty("user_id"))
        .groupBy("card_id", "user_id")
        .agg(F.count("*").alias("payments"), F.count_if("anomaly").alias("alerts"))
    )
    base_risk = F.sum("alerts") / F.sum("payments")
    mean_risk = F.sum(F.col("payments") * F.col("risk")) / F.sum("payments")
    blended_risk = base_weight * base_risk + (1 - base_weight) * mean_risk

    salt_counts = {
        join_key: salt_count_per_key(edges, [join_key])
        for join_key in ("card_id", "user_id")
    }

    def join_risks(risks: DataFrame, join_key: str) -> DataFrame:
        """Join risks to the edges. Salting is identical in every iteration, so a stage reuses the edges' shuffle."""
        return add_salt(edges, salt_counts[join_key]).join(
            replicate_per_salt(risks, salt_counts[join_key]), [join_key, SALT]
        )

    card_risks = edges.groupBy("card_id").agg(
        base_risk.alias("base_risk"), base_risk.alias("risk")
    )
    for iteration in range(num_iterations):
        if iteration and not iteration % _ITERATIONS_PER_STAGE:
            card_risks = materialize(card_risks)
        user_risks = (
            join_risks(card_risks, "card_id")
            .groupBy("user_id")
            .agg(mean_risk.alias("risk"))
        )
        by_card = join_risks(user_risks, "user_id").groupBy("card_id")
        card_risks = by_card.agg(
            base_risk.alias("base_risk"), blended_risk.alias("risk")
        )
    return card_risks
