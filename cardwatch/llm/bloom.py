"""A log-frequency Bloom filter that stores approximate counts in a few bits per key.

See Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). Each count is quantised to its bit length,
called its level, and the key is inserted once for every level up to that one. A lookup probes successive levels until
the first miss. Errors are one-sided: a level is never underestimated, and is overestimated about 1% of the time.

All bits of an insertion fall in one 64-bit word, so a probe costs one memory access. The filter is partitioned by key
range into segments that are built independently.
"""

from __future__ import annotations

import numpy as np

from cardwatch.llm import ragged

_BITS_PER_INSERTION = 12
_NUM_HASHES = 5
_MAX_LEVEL = 62


def assign_segments(keys: np.ndarray, segment_count: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(segment_count) >> 32).view(np.int64)


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def dequantise(levels: np.ndarray) -> np.ndarray:
    """Return the geometric midpoint of each level's count range, or 0 for level 0."""
    upper_bounds = 2.0 ** np.arange(_MAX_LEVEL + 1)
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))[levels]


def _locate_bits(
    keys: np.ndarray, level: int, sizes: np.ndarray | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index within the segment and the bit mask for each key at the given level."""
    hashes = ragged.mix64(keys + np.uint64(level))
    masks = np.zeros(len(keys), np.uint64)
    for hash_idx in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> 6 * hash_idx & 63)
    return ((hashes >> 32) * sizes >> 32).view(np.int64), masks


def build_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a segment as an array of 64-bit words, sized to fit the given distinct keys."""
    levels = quantise(counts)
    words = np.zeros(int(levels.sum()) * _BITS_PER_INSERTION // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_locate_bits(keys, level, np.uint64(len(words))))
    return words


def probe(
    words: np.ndarray, offsets: np.ndarray, segment_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in its segment. `words` and `offsets` hold the segments as a ragged array."""
    starts = offsets[segment_ids]
    sizes = np.diff(offsets).astype(np.uint64)[segment_ids]
    levels = np.zeros(len(keys), np.int8)
    active_idx = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        word_idx, masks = _locate_bits(keys[active_idx], level, sizes[active_idx])
        active_idx = active_idx[words[starts[active_idx] + word_idx] & masks == masks]
        if not len(active_idx):
            break
        levels[active_idx] = level
    return levels
