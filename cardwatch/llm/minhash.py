"""MinHash LSH banding and exact Jaccard similarity over the character shingles of lines.

A line shorter than the shingle width is treated as a single shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwatch.llm import ragged

_CACHE_BLOCK_BYTES = 128 << 10
_DENSIFICATION_BATCH_SIZE = 6
_ENTRIES_PER_SLOT = 500_000
_MAX_MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Texts match if the Jaccard similarity of their shingle sets is at least `threshold`."""

    shingle_chars: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 7

    def __post_init__(self) -> None:
        if (
            min(self.shingle_chars, self.bands, self.rows_per_band) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError("sizes must be positive, and the threshold in (0, 1]")

    def recall(self, similarity: float) -> float:
        """Estimate the probability that two texts share a band. The defaults give 0.999 at 0.8 and 0.99999 at 0.85."""
        return 1 - (1 - similarity**self.rows_per_band) ** self.bands


def _clip_shingles_to_texts(
    shingles: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingles as a ragged array, overwriting any that cross a text boundary with that text's last shingle."""
    ends = offsets[1:-1, None]
    shingles[ends - np.arange(1, width)] = shingles[ends - width]
    return shingles, np.minimum(offsets, len(shingles))


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    code_points, offsets = ragged.to_code_points(texts, width)
    hashes = code_points[: len(code_points) - width + 1] * np.uint32(0x9E3779B1)
    for shift in range(1, width):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    hashes ^= hashes >> 15
    hashes *= np.uint32(0x85EBCA6B)
    return _clip_shingles_to_texts(hashes, offsets, width)


def compute_signatures(
    shingle_hashes: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute MinHash signatures from 32-bit shingle hashes, as one column of `num_bins` values per text.

    Uses one permutation hashing: the hash range is split into bins and each bin keeps its minimum, so a shingle is
    hashed only once. An empty bin copies the first non-empty bin in its own random probe sequence, which is the same
    for all texts. See Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
    """
    num_texts = len(offsets) - 1
    bins = np.full(num_texts * num_bins, np.iinfo(np.uint32).max, np.uint32)
    bin_indices = np.repeat(np.arange(0, len(bins), num_bins), np.diff(offsets))
    bin_indices += (shingle_hashes >> 16) * num_bins >> 16
    np.minimum.at(bins, bin_indices, shingle_hashes >> 1)
    # Adding one wraps the empty bins around to zero.
    signatures = np.ascontiguousarray(bins.reshape(num_texts, num_bins).T) + 1
    rng = np.random.default_rng(0)
    while len(sparse_columns := np.flatnonzero(signatures.min(axis=0) == 0)):
        sparse_signatures = signatures.take(sparse_columns, axis=1)
        densified = sparse_signatures.copy()
        for _ in range(_DENSIFICATION_BATCH_SIZE):
            densified += sparse_signatures.take(rng.permutation(num_bins), axis=0) * (
                densified == 0
            )
        signatures[:, sparse_columns] = densified
    return signatures


def compute_band_keys(texts: pa.Array, config: MinHashConfig) -> np.ndarray:
    """Hash each signature band, returning a matrix with one row per text and one column per band."""
    signatures = compute_signatures(
        *_shingle_hashes(texts, config.shingle_chars),
        config.bands * config.rows_per_band,
    )
    keys = np.arange(config.bands, dtype=np.uint64)[:, None] << 32
    for row in signatures.reshape(config.rows_per_band, config.bands, -1):
        keys = ragged.mix64(keys + row)
    return keys.T


def find_candidate_buckets(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return `bucket` and `node` for every band shared by two or more texts, given rows of `node` and binary `value`.

    Most band keys are unique, so they are shuffled in packed form and only expanded to rows once a collision is found.
    A key that repeats within a batch is already known to be shared: one entry goes to the key's slot to be matched
    against other batches, and the rest are salted across slots. This prevents skew from hot keys.
    """
    num_slots = texts.count() * config.bands // _ENTRIES_PER_SLOT + 1

    def partition_band_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["value"]
            keys = np.concatenate(
                [
                    compute_band_keys(values[batch_slice], config)
                    for batch_slice in ragged.batch_slices(values, _CACHE_BLOCK_BYTES)
                ]
            )
            order = np.argsort(keys, axis=None)
            buckets = keys.ravel()[order]
            nodes = batch["node"].to_numpy()[order // config.bands]
            is_shared = ragged.has_equal_neighbour(buckets)
            slot_ids = (
                np.where(
                    ragged.is_run_start(buckets),
                    buckets,
                    buckets + nodes.view(np.uint64),
                ).astype(np.uint32)
                % num_slots
            )
            order = np.argsort(
                slot_ids.astype(np.min_scalar_type(num_slots)), kind="stable"
            )
            yield ragged.pack(
                slot_ids[order],
                buckets=buckets[order],
                nodes=nodes[order],
                shared=is_shared[order],
            )

    def filter_shared_buckets(slot_table: pa.Table) -> pa.Table:
        buckets, nodes, is_shared = (
            ragged.unpack(slot_table[name].combine_chunks(), dtype)
            for name, dtype in (
                ("buckets", np.int64),
                ("nodes", np.int64),
                ("shared", np.bool),
            )
        )
        sorted_buckets = np.sort(buckets)
        shared_indices = np.flatnonzero(
            is_shared
            | pd.Index(buckets).isin(
                sorted_buckets[~ragged.is_run_start(sorted_buckets)]
            )
        )
        return pa.table(
            {"bucket": buckets[shared_indices], "node": nodes[shared_indices]}
        )

    packed = texts.select("node", "value").mapInArrow(
        partition_band_keys, "slot bigint, buckets binary, nodes binary, shared binary"
    )
    return packed.groupBy("slot").applyInArrow(
        filter_shared_buckets, "bucket bigint, node bigint"
    )


def jaccard(left: pa.Array, right: pa.Array, width: int) -> np.ndarray:
    """Compute the exact Jaccard similarity of every left-right pair. Shingles are compared by value, not by hash."""
    num_texts = len(left) + len(right)
    text_bits = num_texts.bit_length()
    code_points, offsets = ragged.to_code_points(pa.concat_arrays([left, right]), width)
    postings, offsets = _clip_shingles_to_texts(
        _assign_shingle_ids(code_points, width, 2**63 >> text_bits), offsets, width
    )
    postings <<= text_bits
    postings |= ragged.parent_indices(offsets)
    postings.sort()
    postings = postings.compress(ragged.is_run_start(postings))
    shingle_ids = postings >> text_bits
    text_ids = postings & (1 << text_bits) - 1
    set_sizes = np.bincount(text_ids, minlength=num_texts)

    # Only shingles present on both sides become columns of the incidence matrix.
    posting_offsets = ragged.run_offsets(shingle_ids)
    is_common = (text_ids[posting_offsets[:-1]] < len(left)) & (
        text_ids[posting_offsets[1:] - 1] >= len(left)
    )
    starts = posting_offsets[:-1].compress(is_common)
    lengths = np.diff(posting_offsets).compress(is_common)
    text_ids = text_ids[ragged.concat_ranges(starts, lengths)]
    posting_offsets = ragged.lengths_to_offsets(lengths)
    intersection_sizes = np.zeros((len(left), len(right)))
    block_size = _MAX_MATRIX_CELLS // num_texts + 1
    for block_start in range(0, len(posting_offsets) - 1, block_size):
        block_offsets = posting_offsets[block_start : block_start + block_size + 1]
        incidence = np.zeros((num_texts, len(block_offsets) - 1), np.float32)
        incidence[
            text_ids[block_offsets[0] : block_offsets[-1]],
            ragged.parent_indices(block_offsets),
        ] = 1
        intersection_sizes += incidence[: len(left)] @ incidence[len(left) :].T
    return intersection_sizes / (
        set_sizes[: len(left), None] + set_sizes[len(left) :] - intersection_sizes
    )


def _assign_shingle_ids(code_points: np.ndarray, width: int, limit: int) -> np.ndarray:
    """Assign a collision-free integer ID below `limit` to the shingle at each position."""
    shingle_ids = code_points.astype(np.int64)
    alphabet_size = id_range = int(code_points.max()) + 1
    for shift in range(1, width):
        if id_range * alphabet_size > limit:
            unique_ids, shingle_ids = np.unique(shingle_ids, return_inverse=True)
            id_range = len(unique_ids)
        shingle_ids = shingle_ids[:-1]
        id_range = id_range * alphabet_size
        shingle_ids *= alphabet_size
        shingle_ids += code_points[shift:]
    return shingle_ids
