"""Deterministic random values derived from a seed and a row's key.

Unlike `rand`, they are stable across partitioning, row order and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 52


@dataclass(frozen=True)
class RandomSampler:
    """Hash-based sampler for rows keyed by the `identity` columns. Different salts give independent samples."""

    seed: int
    identity: Sequence[Column | str]

    def unit(self, salt: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self.seed}:{salt}"), *self.identity), 64 - _BITS
        )
        return (bits + 0.5) / float(2**_BITS)

    def uniform(self, salt: str, low: float, high: float) -> Column:
        return low + (high - low) * self.unit(salt)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from `low` to `high`, inclusive."""
        return (low + F.floor((high - low + 1) * self.unit(salt))).cast("int")

    def sign(self, salt: str) -> Column:
        return F.when(self.unit(salt) < 0.5, -1).otherwise(1)

    def normal(self, salt: str, sigma: float) -> Column:
        """Sample from a zero-mean Gaussian using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(self.unit(f"{salt} radius")))
        return sigma * radius * F.cos(math.tau * self.unit(f"{salt} angle"))
