"""Corpus-wide removal of exact and near-duplicate lines.

Exact duplicates are merged first. Distinct lines are bucketed with MinHash LSH, candidates that share a band are
verified by exact Jaccard similarity, and a distributed union-find groups the verified edges into connected components.
Only the first occurrence in each component is retained, ordered by `doc_id` (nulls last) and then by line number.

Text is split on line feeds. Blank lines only affect layout, so they are neither compared nor removed.
"""

from __future__ import annotations

import functools
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import minhash, tiles
from cardwatch.llm.documents import document_key, with_document_key
from cardwatch.llm.minhash import MinHashConfig
from cardwatch.operators.components import connected_components
from cardwatch.operators.joins import join_salted, prefilter_by_batch_keys
from cardwatch.sources.folders import materialize

BLOCK_LINES = 1024

_BYTES_PER_LINE = 512


def _has_content(line: Column) -> Column:
    return F.ltrim(line, F.lit(string.whitespace)) != ""


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct line's bytes as `value`, its `first` occurrence, and a unique `node` ID.

    Node IDs decrease each time the occurrence count doubles, so the smallest ID in a bucket belongs to one of its most
    frequent lines. That line tends to be the one the others are variants of.
    """
    lines = docs.select(document_key().alias("doc"), "text").select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # The hash is the first grouping key only because it sorts faster than text.
    distinct_lines = (
        lines.filter(_has_content(F.col("line")))
        .groupBy(F.hash("line"), "line")
        .agg(
            F.min(F.struct("doc", "line_no")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    node_id = F.monotonically_increasing_id() - F.shiftleft(
        F.floor(F.log2("copies")), 56
    )
    return materialize(
        distinct_lines.select(
            node_id.alias("node"), F.col("line").cast("binary").alias("value"), "first"
        )
    )


def link_similar_lines(
    lines: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Return edges connecting all similar lines that share an LSH band, given rows of `node` and binary `value`.

    Each line is first compared with the leader (smallest node ID) of each of its buckets, which resolves a cluster of
    near-duplicates in linear time. Lines that match their leader are transitively connected, so only unmatched lines
    are compared with the rest of the bucket. Tiles have about `block_lines` lines per side, or fewer for long lines.
    """
    bucket_members = materialize(minhash.find_candidate_buckets(lines, config))
    with_leaders = materialize(
        join_salted(
            bucket_members,
            bucket_members.groupBy("bucket").agg(F.min("node").alias("leader")),
            ["bucket"],
        )
    )
    leader_buckets = materialize(
        with_leaders.select("node", F.col("leader").alias("bucket")).distinct()
    )
    weight = F.greatest(F.octet_length("value"), F.lit(_BYTES_PER_LINE)).alias("weight")
    candidates = materialize(
        prefilter_by_batch_keys(
            lines, leader_buckets, ["node"], leader_buckets.count()
        ).select("node", "value", weight)
    )

    def are_similar(probes: pa.Array, entries: pa.Array) -> np.ndarray:
        return (
            minhash.jaccard(probes, entries, config.shingle_chars) >= config.threshold
        )

    def verify_candidates(bucketed_nodes: DataFrame) -> DataFrame:
        weighted_nodes = materialize(
            bucketed_nodes.join(candidates.select("node", "weight"), "node")
        )
        tiled_nodes = tiles.assign_tiles(weighted_nodes, block_lines * _BYTES_PER_LINE)
        return tiles.link_tiles(
            tiled_nodes.join(candidates.select("node", "value"), "node"), are_similar
        )

    leader_edges = materialize(
        verify_candidates(
            leader_buckets.withColumn("is_probe", F.col("node") != F.col("bucket"))
        )
    )

    non_leaders = with_leaders.filter("node != leader")
    unmatched = materialize(
        non_leaders.join(
            leader_edges.toDF("node", "leader"), ["node", "leader"], "left_anti"
        )
    )
    bucket_peers = prefilter_by_batch_keys(
        non_leaders, unmatched, ["bucket"], unmatched.count()
    )
    probes_and_entries = unmatched.withColumn("is_probe", F.lit(True)).unionByName(
        bucket_peers.withColumn("is_probe", F.lit(False))
    )
    return leader_edges.union(verify_candidates(probes_and_entries.drop("leader")))


def _find_retained_lines(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the retained line numbers (`kept`) for each `doc` that contains the first occurrence of a line."""
    lines = _distinct_lines(docs)
    components = connected_components(link_similar_lines(lines, config))
    component_members = components.union(
        components.select("root", F.col("root").alias("itself")).distinct()
    )
    linked_lines = prefilter_by_batch_keys(
        lines.select("node", "first"),
        component_members,
        ["node"],
        2 * components.count(),
    )
    linked_lines = materialize(linked_lines.join(component_members, "node"))
    first_per_component = linked_lines.groupBy("root").agg(
        F.min("first").alias("first")
    )
    # Retained lines have odd counts: unlinked lines appear once, the first of a component three times, the rest twice.
    positions = functools.reduce(
        DataFrame.union,
        (df.select("first.*") for df in (lines, linked_lines, first_per_component)),
    )
    return materialize(_find_odd_count_lines(positions))


def _find_odd_count_lines(positions: DataFrame) -> DataFrame:
    """Return the `line_no` values that occur an odd number of times in each `doc`, by XORing 64-line bitmaps."""
    bitmaps = positions.groupBy("doc", F.expr("line_no - line_no % 64 as start")).agg(
        F.bit_xor(F.expr("shiftleft(1L, line_no % 64)")).alias("bits")
    )
    set_bits = F.filter(
        F.sequence(F.lit(0), F.length(F.bin("bits")) - 1),
        lambda bit: F.bit_get("bits", bit) == 1,
    )
    line_numbers = F.transform(set_bits, lambda bit: F.col("start") + bit)
    return bitmaps.groupBy("doc").agg(
        F.flatten(F.collect_list(line_numbers)).alias("kept")
    )


def _with_retained_lines(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    joined = with_document_key(docs).join(
        _find_retained_lines(docs, config), "doc", "left"
    )
    return joined.withColumns(
        {
            "old_text": F.coalesce("row.text", F.lit("")),
            "kept": F.coalesce("kept", F.array()),
        }
    )


def _rebuild_texts(docs: DataFrame) -> DataFrame:
    with_lines = docs.withColumn("lines", F.split("old_text", "\n"))
    line_numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    annotated = with_lines.withColumn(
        "compared",
        F.filter(line_numbers, lambda line_no: _has_content(F.col("lines")[line_no])),
    )
    annotated = annotated.withColumn(
        "removed_lines", F.array_except("compared", "kept")
    )
    retained_lines = F.transform(
        F.array_except(line_numbers, "removed_lines"),
        lambda line_no: F.col("lines")[line_no],
    )
    return annotated.select(
        "row",
        F.size("compared").cast("bigint").alias("n_lines"),
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
        F.when(F.isnotnull("row.text"), F.array_join(retained_lines, "\n")).alias(
            "text"
        ),
    )


def dedup_lines(docs: DataFrame, config: MinHashConfig = MinHashConfig()) -> DataFrame:
    """Deduplicate lines across the corpus and report the result for each input row.

    Returns `doc_id`, `n_lines` (non-blank), `n_removed`, `removed_lines` (zero-based) and the remaining `text`. Null
    and blank texts are returned unchanged. Rows with the same ID and text are treated as one document and have the
    same lines removed.
    """
    deduplicated = _rebuild_texts(
        _with_retained_lines(docs.select("doc_id", "text"), config)
    )
    return deduplicated.select(
        "row.doc_id", "n_lines", "n_removed", "removed_lines", "text"
    )


def drop_repeated_lines(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Remove duplicate lines from `text` and drop rows that contain only duplicates. Other columns are preserved."""
    deduplicated = _rebuild_texts(
        _with_retained_lines(docs, config).filter(
            (F.size("kept") > 0) | ~_has_content(F.col("old_text"))
        )
    )
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
