from __future__ import annotations

import random
from collections import defaultdict
from statistics import fmean

import pytest

from cardwatch.operators import places
from cardwatch.operators.components import connected_components
from cardwatch.plans import investigation
from cardwatch.sources.tables import load
from tests import brute_force
from tests.builders import (
    make_dataframe,
    make_payment,
    payments,
    place,
    make_stored_transaction,
)
from tests.support import index_by, collect_rows


@pytest.mark.parametrize("links_in_memory", [3, 10_000])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, configure, links_in_memory
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    nodes = random.Random(4).sample(range(1000), 200)
    chain = nodes[:120]
    star = nodes[120:180]
    cycle = nodes[180:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ] * 2
    components_df = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint"), links_in_memory
    )
    assert index_by("node", components_df, "root") == {
        node: min(component)
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    }


def test_hotspots_merge_cells_diagonally_and_across_antimeridian(spark):
    dense_coords = [
        (0.1, 179.9),
        (0.6, -179.9),
        (0.6, -179.4),
        (5.0, -0.1),
        (5.0, 360.1),
        (-90.0, 40.0),
    ]
    coords = dense_coords * 3 + [(1.1, -179.4)] * 2
    rows = [
        make_stored_transaction(f"t{i}", anomaly=True, location=place(*coord))
        for i, coord in enumerate(coords)
    ]
    hotspots_df = places.alert_hotspots(
        make_dataframe(spark, "stored_transactions", rows)
    ).select("cell_y", "cell_x", "cells")
    assert sorted(map(tuple, hotspots_df.collect())) == [
        (-180, 80, 1),
        (0, 359, 3),
        (10, 0, 2),
    ]


def assert_homes_minimize_distance(homes_df, rows: list[dict]) -> None:
    """Assert that each home's mean distance to its card's locations is at most the medoid's, within tolerance."""
    locations_by_card = defaultdict(list)
    for row in rows:
        if row["card_id"] is not None and brute_force.is_located(row):
            locations_by_card[row["card_id"]].append(row["location"])
    homes_by_card = index_by("card_id", homes_df)
    assert set(homes_by_card) == {
        card_id
        for card_id, locations in locations_by_card.items()
        if len(locations) >= 5
    }
    for card_id, home in homes_by_card.items():
        locations, home_location = locations_by_card[card_id], place(
            home["home_latitude"], home["home_longitude"]
        )
        home_mean_km, *candidate_means_km = (
            fmean(brute_force.distance_km(origin, location) for location in locations)
            for origin in [home_location, *locations]
        )
        assert (
            abs(home_location["latitude"]) <= 90
            and abs(home_location["longitude"]) <= 180
        )
        assert home["positions"] == len(locations) and home["mean_km"] == pytest.approx(
            home_mean_km, abs=0.001
        )
        assert home_mean_km <= 1.01 * min(candidate_means_km) + 0.1


def test_home_estimates_on_typical_and_edge_case_data(spark, data_dir, odd_dir):
    for input_dir in (data_dir, odd_dir):
        rows = collect_rows(load(spark, input_dir, "card_transactions"))
        assert_homes_minimize_distance(
            investigation.estimate_card_homes(spark, input_dir), rows
        )


def test_home_estimate_for_high_volume_card_on_antimeridian(spark):
    rng = random.Random(5)
    locations = [
        place(rng.gauss(10, 0.1), (rng.gauss(180, 0.1) + 180) % 360 - 180)
        for _ in range(500)
    ]
    locations += [place(rng.gauss(40, 1), rng.gauss(0, 1)) for _ in range(150)]
    rows = [
        make_payment(seq, 0, location=location)
        for seq, location in enumerate(locations)
    ]
    homes_df = places.estimate_card_homes(payments(spark, rows))
    assert_homes_minimize_distance(homes_df, rows)
    assert brute_force.distance_km(place(*homes_df.first()[2:4]), place(10, 180)) < 15


def test_home_estimate_with_three_clusters_is_independent_of_row_count(spark):
    rng = random.Random(6)
    cluster_centres = [(50, 8)] * 8 + [(41, -4)] * 7 + [(42, 13)] * 5
    locations = [
        place(rng.gauss(lat, 0.1), rng.gauss(lon, 0.1))
        for lat, lon in cluster_centres * 10
    ]
    small_card_rows = [
        make_payment(seq, 0, card_id="small", location=location)
        for seq, location in enumerate(locations)
    ]
    large_card_rows = [
        make_payment(seq, 0, card_id="large", location=location)
        for seq, location in enumerate(locations * 300, len(locations))
    ]
    homes_df = places.estimate_card_homes(
        payments(spark, small_card_rows + large_card_rows)
    )
    assert_homes_minimize_distance(
        homes_df.filter("card_id = 'small'"), small_card_rows
    )
    large_card, small_card = homes_df.orderBy("card_id").collect()
    assert large_card.positions == 60_000 and large_card.mean_km == pytest.approx(
        small_card.mean_km, abs=0.01
    )
    assert brute_force.distance_km(place(*large_card[2:4]), place(*small_card[2:4])) < 3
