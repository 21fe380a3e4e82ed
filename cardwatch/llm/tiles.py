"""Tiled comparison of each bucket's probes against its entries, for buckets of any size.

The probes and entries of a large bucket are each split into blocks of bounded weight. Every pair of a probe block and
an entry block forms a tile, which covers all comparisons and distributes them across the cluster. A tile emits only
enough edges to preserve connectivity, always fewer than it has members, rather than every matching pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import ragged
from cardwatch.operators.components import compress_to_stars
from cardwatch.operators.joins import join_salted

_MAX_BUFFERED_LINKS = 100_000
# Most tiles are tiny, so they are compared in batches of up to this fraction of a block, ignoring cross-tile matches.
_BATCH_FRACTION = 1 / 20


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign (`bucket`, `node`, `is_probe`, `weight`) rows to tiles, returning (`tile`, `node`, `is_probe`, `share`).

    `share` is the row's weight as a fraction of a block. Buckets in which no probe has another node to compare against
    are dropped. `members` is scanned multiple times.
    """
    is_probe = F.col("is_probe")
    block_counts = (
        members.groupBy("bucket")
        .agg(
            F.ceil(F.sum(F.when(is_probe, F.col("weight"))) / block_weight).alias(
                "probe_blocks"
            ),
            F.ceil(F.sum(F.when(~is_probe, F.col("weight"))) / block_weight).alias(
                "entry_blocks"
            ),
            (F.min("node") < F.max("node")).alias("is_shared"),
        )
        .where("is_shared and probe_blocks > 0 and entry_blocks > 0")
    )
    num_blocks = F.when(is_probe, F.col("probe_blocks")).otherwise(
        F.col("entry_blocks")
    )
    num_opposite_blocks = F.when(is_probe, F.col("entry_blocks")).otherwise(
        F.col("probe_blocks")
    )
    block = F.pmod(F.xxhash64("node"), num_blocks)
    tile = F.when(is_probe, F.xxhash64("bucket", block, "other")).otherwise(
        F.xxhash64("bucket", "other", block)
    )
    return (
        join_salted(members, block_counts, ["bucket"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_opposite_blocks - 1)))
        .select(
            tile.alias("tile"),
            "node",
            "is_probe",
            (F.col("weight") / block_weight).alias("share"),
        )
    )


def link_tiles(
    tiled_df: DataFrame, match_fn: Callable[[pa.Array, pa.Array], np.ndarray]
) -> DataFrame:
    """Return edges from a `node` to a smaller `root` that form the same connected components as the tiles' matches.

    `tiled_df` must also include each node's `value`. `match_fn` takes arrays of probe values and entry values and
    returns a Boolean matrix.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer, buffer_size = [], 0
        for rows in _rebatch_by_tile(batches):
            nodes, tile, is_probe = (
                rows[name].to_numpy(zero_copy_only=False)
                for name in ("node", "tile", "is_probe")
            )
            is_match = match_fn(
                rows["value"].filter(is_probe), rows["value"].filter(~is_probe)
            )
            probe_idx, entry_idx = np.nonzero(
                is_match & (tile[is_probe, None] == tile[~is_probe])
            )
            edge_buffer.append(
                _spanning_edges(
                    nodes[is_probe][probe_idx], nodes[~is_probe][entry_idx], len(nodes)
                )
            )
            buffer_size += 1 + edge_buffer[-1].shape[1]
            if buffer_size >= _MAX_BUFFERED_LINKS:
                yield pa.record_batch(list(np.hstack(edge_buffer)), ["node", "root"])
                edge_buffer, buffer_size = [], 0
        if edge_buffer:
            yield pa.record_batch(list(np.hstack(edge_buffer)), ["node", "root"])

    # Tiles are compute-heavy for their size in bytes, so AQE must not coalesce their partitions.
    num_partitions = int(tiled_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A total order makes task retries deterministic, so downstream stages can mix edges from different attempts.
    sorted_df = tiled_df.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", "is_probe", "node"
    )
    return sorted_df.mapInArrow(link_partition, "node bigint, root bigint")


def _spanning_edges(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    if len(src) >= num_nodes:
        return np.ascontiguousarray(
            compress_to_stars(pd.DataFrame({"node": src, "root": dst})).to_numpy().T
        )
    return np.stack([np.maximum(src, dst), np.minimum(src, dst)]).compress(
        src != dst, axis=1
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by tile so that no tile spans multiple batches."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        starts = ragged.run_offsets(rows["tile"].to_numpy())[:-1]
        splits = starts[
            ragged.is_run_start(
                np.cumsum(rows["share"].to_numpy())[starts] // _BATCH_FRACTION
            )
        ].tolist()
        yield from (rows[start:end] for start, end in itertools.pairwise(splits))
        remainder = [rows[splits[-1] :]]
    yield from remainder
