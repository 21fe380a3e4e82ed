"""Connected components using a distributed union-find.

Each task runs union-find on a bounded number of edges. Trees that span tasks are then merged by a
large-star and a small-star step; see Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations grows with the logarithm of a component's size, not with its diameter, and
the edge count never increases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.joins import join_salted
from cardwatch.sources.folders import materialize


def connected_components(
    edge_list: DataFrame, max_edges_in_memory: int = 500_000
) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """

    def merge_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > max_edges_in_memory:
                yield compress_to_stars(pd.concat(buffer))
                buffer = []
        if buffer:
            yield compress_to_stars(pd.concat(buffer))

    edges = edge_list.toDF("node", "root")
    while True:
        edges = materialize(edges.distinct())
        num_partitions = max(math.ceil(edges.count() / max_edges_in_memory), 1)
        edges = materialize(
            edges.coalesce(num_partitions).mapInPandas(merge_locally, edges.schema)
        )
        if num_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def compress_to_stars(edges: pd.DataFrame) -> pd.DataFrame:
    """Connect each node directly to the smallest node in its component, using union-find with path compression."""
    codes, nodes = pd.factorize(
        pd.concat([edges["node"], edges["root"]]).to_numpy(), sort=True
    )
    endpoints = codes.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    return pd.DataFrame(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = (
        edges.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    return join_salted(edges, min_roots, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_salted(edges, min_roots, ["node"]).select(
        child.alias("node"), F.col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a parent."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.count_if(F.col("end") == 0).alias("roots")
    )
    return degrees.where("roots > 0 and links > 1").isEmpty()
