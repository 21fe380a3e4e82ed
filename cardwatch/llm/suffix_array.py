"""A word-level suffix array for a single corpus shard, with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cardwatch.llm import ragged

NO_SYMBOL = -1


class SuffixArray:
    """A suffix array over `symbols`. `order` holds the start positions of the suffixes in lexicographic order.

    Symbols must be non-negative and end with a unique sentinel, so that no comparison runs out of bounds.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        """Build the array by prefix doubling. Each iteration re-sorts only the suffixes that are still tied."""
        size = len(symbols)
        self.symbols = symbols
        self.order = np.arange(size)
        tied = np.arange(size)
        keys = symbols
        rank = np.empty(size, np.int64)
        prefix_length = 1
        while len(tied):
            sort_order = np.argsort(keys)
            suffixes = self.order[tied][sort_order]
            keys = keys[sort_order]
            self.order[tied] = suffixes
            rank[suffixes] = np.maximum.accumulate(
                np.where(ragged.is_run_start(keys), tied, 0)
            )
            still_tied = np.flatnonzero(ragged.has_equal_neighbour(keys))
            tied = tied[still_tied]
            suffixes = suffixes[still_tied]
            keys = rank[suffixes] * size + rank[suffixes + prefix_length]
            prefix_length = 2 * prefix_length

    def search(
        self, patterns: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search every suffix of `patterns`, extending the matches by one symbol per step until none remain.

        Each step yields the match length, the start positions of the suffixes that still match, and the lower and
        upper bounds of their ranges in `order`. Every pattern must end with `NO_SYMBOL`, which never matches.
        """
        starts = np.arange(len(patterns))
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            is_valid = patterns[starts + length] != NO_SYMBOL
            starts = starts[is_valid]
            low = low[is_valid]
            high = high[is_valid]
            targets = patterns[starts + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            has_match, length = low < high, length + 1
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
            yield length, starts, low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_less = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
            active = active[low[active] < high[active]]
        return low
