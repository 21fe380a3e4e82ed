"""Detect geographic alert hotspots and estimate each card's home location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.geo import EARTH_RADIUS_KM, has_finite_coordinates
from cardwatch.operators.components import connected_components
from cardwatch.operators.joins import (
    SALT,
    add_salt,
    salt_count_per_key,
    replicate_per_salt,
)
from cardwatch.sources.folders import materialize

CELLS_PER_DEGREE = 2

_CELLS_PER_ROW = 360 * CELLS_PER_DEGREE
# (north, east) offsets to four of a cell's eight neighbours. Adjacency is symmetric, which covers the other four.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

_AXES = ("x", "y", "z")
_MEDIAN_STARTS = 12
_MEDIAN_ITERATIONS = 5
# Line search multipliers: the Weiszfeld step undershoots near a cluster of points, and the Newton step often overshoots.
_STEP_SIZES = {
    "weiszfeld": [0.0, 1.0, 2.0, 8.0, 50.0, 500.0],
    "newton": [0.125, 0.25, 0.5, 1.0],
}
_ONE_METRE_RADIANS = 0.001 / EARTH_RADIUS_KM


def _cell_id(y: Column, x: Column) -> Column:
    """Return a grid cell's row-major ID, ordered by y and then x."""
    return y * _CELLS_PER_ROW + F.pmod(x, F.lit(_CELLS_PER_ROW))


def _cell_y(cell: Column) -> Column:
    return F.floor(cell / _CELLS_PER_ROW)


def _cell_x(cell: Column) -> Column:
    return F.pmod(cell, F.lit(_CELLS_PER_ROW))


def alert_hotspots(stored_records: DataFrame, min_alerts: int = 3) -> DataFrame:
    """Find clusters of adjacent half-degree grid cells that each contain at least `min_alerts` alerts."""
    latitude = F.col("location.latitude")
    longitude = F.col("location.longitude")
    cell = F.col("cell")
    binned_records = stored_records.filter(
        has_finite_coordinates(F.col("location")) & latitude.between(-90, 90)
    ).withColumn(
        "cell",
        _cell_id(
            F.floor(latitude * CELLS_PER_DEGREE),
            F.floor(longitude % 360 * CELLS_PER_DEGREE),
        ),
    )
    dense_cells = materialize(
        binned_records.filter("anomaly")
        .groupBy(cell)
        .count()
        .filter(F.col("count") >= min_alerts)
        .select(cell)
    )
    neighbours = F.array(
        *(
            _cell_id(_cell_y(cell) + dy, _cell_x(cell) + dx)
            for dy, dx in _NEIGHBOUR_OFFSETS
        )
    )
    edges = dense_cells.select(cell, F.explode(neighbours).alias("neighbour")).join(
        dense_cells.toDF("neighbour"), "neighbour"
    )
    components = connected_components(edges).toDF("cell", "root")
    hotspots = dense_cells.join(components, "cell", "left").select(
        cell, F.coalesce("root", cell).alias("root")
    )
    return (
        binned_records.join(
            F.broadcast(hotspots), "cell"
        )  # Safe to broadcast: the full grid has only 361 x 720 cells.
        .groupBy(
            _cell_y(F.col("root")).cast("int").alias("cell_y"),
            _cell_x(F.col("root")).cast("int").alias("cell_x"),
        )
        .agg(
            F.count_distinct(cell).alias("cells"),
            F.count("*").alias("transactions"),
            F.count_if("anomaly").alias("alerts"),
            F.count_distinct(F.when(F.col("anomaly"), F.col("card_id"))).alias("cards"),
        )
        .withColumn("alert_rate", F.col("alerts") / F.col("transactions"))
    )


def estimate_card_homes(payments: DataFrame, min_positions: int = 5) -> DataFrame:
    """Estimate each card's home as the geometric median: the point that minimizes mean distance to its payments.

    Unlike the mean, the median is robust to travel and outliers. The problem is non-convex on a sphere, so each card is
    initialized at the best of several sampled locations, then refined by a line search in each iteration. Steps need
    only sums over the locations, so all cards share one code path and hot keys are pre-aggregated before the shuffle.
    """
    lat_rad = F.radians("location.latitude")
    lon_rad = F.radians("location.longitude")
    point = _vector(
        F.cos(lat_rad) * F.cos(lon_rad), F.cos(lat_rad) * F.sin(lon_rad), F.sin(lat_rad)
    ).alias("point")
    valid_payments = payments.filter(
        F.col("card_id").isNotNull() & has_finite_coordinates(F.col("location"))
    )
    points = materialize(
        valid_payments.select("card_id", F.xxhash64("seq").alias("draw"), point)
    )
    salt_counts = salt_count_per_key(points, ["card_id"])

    def select_best_centres(candidates: DataFrame) -> DataFrame:
        joined = add_salt(points, salt_counts, ["draw"]).join(
            replicate_per_salt(candidates, salt_counts), ["card_id", SALT]
        )
        tangent_offsets = _with_tangent_offsets(
            joined.withColumn("centre", F.explode("centres"))
        )
        candidate_stats = tangent_offsets.groupBy("card_id", "centre").agg(
            *_median_step_aggregates()
        )
        best_candidate = F.min(
            F.struct("angle", "centre", "positions", "weiszfeld", "spread")
        ).alias("best")
        return materialize(
            candidate_stats.groupBy("card_id")
            .agg(best_candidate)
            .select("card_id", "best.*")
        )

    # Sample the initial centres by taking the point with the lowest hash (`draw`) in each hash bucket.
    sampled_points = points.groupBy(
        "card_id", F.pmod("draw", F.lit(_MEDIAN_STARTS))
    ).agg(F.min_by("point", "draw").alias("start"), F.count("*").alias("positions"))
    initial_centres = sampled_points.groupBy("card_id").agg(
        F.collect_list("start").alias("centres"), F.sum("positions").alias("all")
    )
    homes = select_best_centres(
        _distinct_centres(
            initial_centres.filter(F.col("all") >= min_positions), F.col("centres")
        )
    )
    for _ in range(_MEDIAN_ITERATIONS):
        candidate_centres = F.concat(*map(_line_search_candidates, _STEP_SIZES))
        homes = select_best_centres(
            _distinct_centres(
                homes.withColumn("newton", _newton_step()), candidate_centres
            )
        )
    x, y, z = (F.col("centre")[axis] for axis in _AXES)
    return homes.select(
        "card_id",
        "positions",
        F.degrees(F.atan2(z, F.hypot(x, y))).alias("home_latitude"),
        F.degrees(F.atan2(y, x)).alias("home_longitude"),
        (F.col("angle") * EARTH_RADIUS_KM).alias("mean_km"),
    )


def _distinct_centres(cards: DataFrame, centres: Column) -> DataFrame:
    return cards.select("card_id", F.array_distinct(centres).alias("centres"))


def _vector(*components: Column) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so that equal vectors have the same representation.
    return F.struct(
        *((component + 0.0).alias(axis) for axis, component in zip(_AXES, components))
    )


def _vector_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def _with_tangent_offsets(df: DataFrame) -> DataFrame:
    """Add the projection of `point` onto the tangent plane at `centre` (`aside`), its norm (`sine`), and their `angle`."""
    point = F.col("point")
    centre = F.col("centre")
    cosine = F.col("cosine")
    return (
        df.withColumn("cosine", sum(point[axis] * centre[axis] for axis in _AXES))
        .withColumn(
            "aside", _vector(*(point[axis] - cosine * centre[axis] for axis in _AXES))
        )
        .withColumn("sine", _vector_norm([F.col("aside")[axis] for axis in _AXES]))
        .withColumn("angle", F.atan2("sine", cosine))
    )


def _median_step_aggregates() -> list[Column]:
    """Build the aggregates for one `centre`: the point count, the mean `angle`, and the inputs for the next step.

    `weiszfeld` is the points' mean offset and `spread` their directions' second moments, both inverse-distance weighted.
    """
    angle = F.col("angle")
    direction = [F.col("aside")[axis] / F.col("sine") for axis in _AXES]

    def weighted_mean(value: Column) -> Column:
        """Return the inverse-distance weighted mean, excluding points at the centre, whose direction is undefined."""
        is_off_centre = F.col("sine") > _ONE_METRE_RADIANS
        return F.zeroifnull(
            F.sum(F.when(is_off_centre, value / angle))
            / F.sum(F.when(is_off_centre, 1 / angle))
        )

    return [
        F.count("*").alias("positions"),
        F.avg(angle).alias("angle"),
        _vector(*(weighted_mean(angle * component) for component in direction)).alias(
            "weiszfeld"
        ),
        F.array(
            *(weighted_mean(d_i * d_j) for d_i in direction for d_j in direction)
        ).alias("spread"),
    ]


def _newton_step() -> Column:
    """Compute the Newton step. In the tangent plane, the inverse Hessian is `spread` divided by its determinant."""
    moments = F.col("spread")
    offset = F.col("weiszfeld")
    determinant = F.greatest(
        (1 - sum(moments[i] ** 2 for i in range(9))) / 2, F.lit(1e-6)
    )
    components = (
        sum(
            moments[3 * row + column] * offset[axis]
            for column, axis in enumerate(_AXES)
        )
        for row in range(3)
    )
    return _vector(*(component / determinant for component in components))


def _line_search_candidates(step: str) -> Column:
    def apply_step(step_size: Column) -> Column:
        candidate = [
            F.col("centre")[axis] + step_size * F.col(step)[axis] for axis in _AXES
        ]
        return _vector(
            *(component / _vector_norm(candidate) for component in candidate)
        )

    return F.transform(F.lit(_STEP_SIZES[step]), apply_step)
