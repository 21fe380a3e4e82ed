"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing" (2012). The search is exact and runs on distinct
fingerprints, so a group of exact duplicates costs no more than a single document.
"""

from __future__ import annotations

import functools
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import ragged, tiles
from cardwatch.llm.documents import document_key, filter_by_document_keys
from cardwatch.operators.components import connected_components
from cardwatch.operators.joins import join_salted
from cardwatch.sources.folders import materialize

_FINGERPRINT_BITS = 64
_VOTE_BATCH_SIZE = 60_000


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprints match within Hamming distance `max_distance`. `segments` and `block_rows` only affect speed."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    segments: int = 2
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.segments < 2
            or _FINGERPRINT_BITS % self.segments
        ):
            raise ValueError(
                "need shingle_words >= 1, max_distance >= 0, and 2 or more segments that divide 64"
            )


def fingerprint(config: SimHashConfig = SimHashConfig()) -> Column:
    """Compute the SimHash of `text`: a bit is 1 if set in the XXH64 of over half the shingles, including duplicates.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than `shingle_words` forms a single shingle,
    and a text with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _bitwise_majority(_shingle_hashes(text, config))
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return ragged.map_texts(fingerprint_batch, "bigint")


def _shingle_hashes(text: bytes, config: SimHashConfig) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, shift, None)
            for shift in range(min(config.shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(config.seed),
        ),
        np.uint64,
    )


def _bitwise_majority(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Map each fingerprint (`node`) in a single-column DataFrame to its component's `root`. Roots are omitted."""

    def within_max_distance(probes: pa.Array, entries: pa.Array) -> np.ndarray:
        differing_bits = probes.to_numpy()[:, None] ^ entries.to_numpy()
        return np.bitwise_count(differing_bits.view(np.uint64)) <= config.max_distance

    nodes = materialize(fingerprints.toDF("node").distinct())
    tiled_df = tiles.assign_tiles(
        _table_entries_and_probes(nodes, config), config.block_rows
    )
    return connected_components(
        tiles.link_tiles(
            tiled_df.withColumn("value", F.col("node")), within_max_distance
        )
    )


def _table_entries_and_probes(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    """Index every fingerprint by each of its segments, and generate probes for a Hamming ball around each segment.

    The sum of `radius + 1` over all segments is `max_distance + 1`, so by the pigeonhole principle two matching
    fingerprints are within the radius in at least one segment. By symmetry, only values up to the segment's own
    need to be probed.
    """
    segment_bits = _FINGERPRINT_BITS // config.segments
    member_dfs = []
    for segment in range(min(config.segments, config.max_distance + 1)):
        radius = (config.max_distance - segment) // config.segments
        bit_flips = (
            bits
            for size in range(radius + 1)
            for bits in itertools.combinations(range(segment_bits), size)
        )
        flip_masks = F.lit([sum(1 << bit for bit in bits) for bits in bit_flips]).cast(
            "array<bigint>"
        )
        entry_key = F.shiftrightunsigned("node", segment * segment_bits).bitwiseAND(
            (1 << segment_bits) - 1
        )
        probe_key = entry_key.bitwiseXOR(F.col("flips"))
        probes = nodes.withColumn("flips", F.explode(flip_masks)).filter(
            probe_key <= entry_key
        )
        for df, key, is_probe in (nodes, entry_key, False), (probes, probe_key, True):
            member_dfs.append(
                df.select(
                    key + (segment << segment_bits), "node", F.lit(is_probe), F.lit(1)
                )
            )
    return functools.reduce(DataFrame.union, member_dfs).toDF(
        "bucket", "node", "is_probe", "weight"
    )


def _with_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    fingerprints = materialize(
        docs.select(document_key().alias("doc"), fingerprint(config).alias("node"))
    )
    joined_df = join_salted(
        fingerprints,
        link_fingerprints(fingerprints.select("node"), config),
        ["node"],
        "left",
    )
    return joined_df.select(
        "doc",
        F.col("node").alias("fingerprint"),
        F.coalesce("root", "node").alias("root"),
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` (a row count) for each input row.

    `component_id` is the smallest `doc_id` in the connected component, or null if all its ids are null. Null and
    empty texts have fingerprint zero, which is matched like any other value. Duplicate rows are preserved.
    """
    df = materialize(_with_components(docs, config))
    groups = df.groupBy("root").agg(
        F.min("doc.doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return join_salted(df, groups, ["root"]).select(
        "doc.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one full row per component, choosing the smallest `doc_id` (nulls last)."""
    representatives = (
        _with_components(docs, config).groupBy("root").agg(F.min("doc").alias("doc"))
    )
    return filter_by_document_keys(docs, representatives.select("doc"))
