from __future__ import annotations

import random
from collections import Counter
from statistics import fmean

import pytest

from cardwatch.llm import mixing
from cardwatch.llm.mixing import MixConfig
from tests.llm.corpora import documents
from tests.support import index_by, collect_rows

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a skewed corpus whose sources contain 30,000, 6,000, 1,000, 3,000 and 0 words."""
    sizes_by_source = {
        "hot": [10, 40] * 600,
        "B": [1, 9, 290] * 20,
        "ä": [100] * 10,
        None: [30] * 100,
        "blank": [0, 0],
    }
    rows = [
        ("w\t" * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    random.Random(0).shuffle(rows)
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(skewed):
    weights = index_by(
        "source", mixing.assign_cyclic_weights(skewed, [5.0, 2.0, 1.0]), "weight"
    )
    assert weights == {"B": 5, "blank": 2, "hot": 1, "ä": 5, None: 2}


def test_excess_budget_is_redistributed_and_sources_approximate_targets(skewed):
    rows = collect_rows(
        mixing.allocate_copies(
            skewed, mixing.assign_cyclic_weights(skewed, [5.0, 2.0, 1.0])
        )
    )
    # With a 40,000-word budget, every source except "hot" is capped at three times its size.
    targets = {"B": 18_000, "blank": 0, "ä": 3000, None: 9000, "hot": 10_000}
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sum(row["taken"] for row in rows if row["source"] == source) - target)
            <= 20
        )
    assert all(
        row["taken"] == row["copies"] * row["size"] and row["copies"] <= 3
        for row in rows
    )


@pytest.mark.parametrize(
    ("exponent", "short", "long"), [(0.0, 0.34, 0.34), (1.0, 0.1, 0.4)]
)
def test_sampled_copies_match_inclusion_probabilities(
    spark, skewed, exponent, short, long
):
    hot_only_weights_df = spark.createDataFrame(
        [("hot", 1.0), ("B", None), ("ä", float("nan")), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    config = MixConfig(share=1.34 * 30_000 / 40_000, size_exponent=exponent)
    rows = collect_rows(mixing.allocate_copies(skewed, hot_only_weights_df, config))
    assert {row["copies"] for row in rows if row["source"] != "hot"} == {0}
    assert {row["copies"] for row in rows if row["source"] == "hot"} == {1, 2}
    for size, probability in (10, short), (40, long):
        assert fmean(
            row["copies"] - 1 for row in rows if row["size"] == size
        ) == pytest.approx(probability, abs=0.05)


def test_mix_matches_allocation_regardless_of_partitioning_or_join_strategy(
    spark, skewed, monkeypatch
):
    weights_df = spark.createDataFrame(
        [("hot", 3.0), ("B", 2.0), (None, 1.0)], WEIGHTS_SCHEMA
    )
    copies = index_by("doc_id", mixing.allocate_copies(skewed, weights_df), "copies")
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    actual = Counter(
        (row.doc_id, row.copy_no)
        for row in mixing.mix_documents(skewed.repartition(5), weights_df).collect()
    )
    assert actual == {
        (doc_id, i + 1): 1 for doc_id, count in copies.items() for i in range(count)
    }


def test_share_exceeding_capacity_allocates_max_copies(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "c"), (2, None)])
    allocation_df = mixing.allocate_copies(
        docs, spark.createDataFrame([("web", 1.0)], WEIGHTS_SCHEMA), MixConfig(share=10)
    )
    assert sorted((row.size, row.taken) for row in allocation_df.collect()) == [
        (0, 0),
        (1, 3),
        (2, 6),
        (2, 6),
    ]
