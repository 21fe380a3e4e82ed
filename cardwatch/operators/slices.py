"""Split ordered rows into contiguous slices of bounded size to mitigate key skew.

As in range partitioning, boundaries are estimated from a small sample. Here they are embedded in the plan as
literals, so a row maps to the same slice in every query branch and on every retry. The sample affects only
load balancing: any set of boundaries produces the same results.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

MIN_ROWS_SETTING = "spark.cardwatch.slice.minRows"
MAX_SLICES = 16_384

_DEFAULT_MIN_ROWS = 30_000
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 24


class Slices:
    """Range boundaries that split hot keys, which have too many rows for one task. Other keys are not split.

    Boundaries follow the sort order, not fixed time intervals, so they work even if a key's rows share one timestamp.
    They can be reused for other rows with the same key and order. The input is counted unless `total` is given.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        total: int | None = None,
    ) -> None:
        # Halve the hash so that adding a slice index cannot overflow.
        self._key_hash = F.shiftright(F.xxhash64(F.lit(0), *key), 1)
        self._point = _point(self._key_hash, *order)
        self._cuts: list[tuple] = []
        total = df.count() if total is None else total
        rows_per_slice = _target_rows_per_slice(df, total)
        if total > rows_per_slice:
            sample, stride = _sample_points(df, self._point, rows_per_slice)
            for _, key_samples in itertools.groupby(
                sample, key=lambda sort_key: sort_key[0]
            ):
                self._cuts += list(key_samples)[stride::stride]
        self._hot = sorted({boundary[0] for boundary in self._cuts})
        self.is_hot = self._key_hash.isin(self._hot)

    @classmethod
    def among(
        cls,
        df: DataFrame,
        is_hot_candidate: Column,
        key: Sequence[str],
        order: Sequence[str],
        total: int,
    ) -> Slices:
        """Build slices that split only keys matching `is_hot_candidate`, so hot-key reads can skip all other rows."""
        slices = cls(df.filter(is_hot_candidate), key, order, total)
        slices.is_hot &= is_hot_candidate
        return slices

    def __len__(self) -> int:
        """Return the total number of slices across all hot keys."""
        return len(self._cuts) + len(self._hot)

    def label(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a slice id that is unique per slice and increases with the sort order within a key."""
        if not self._cuts:
            return df.withColumn(output_column, self._key_hash)
        sort_key = F.when(self.is_hot, self._point)
        return _add_boundary_index(df, output_column, sort_key, self._cuts).withColumn(
            output_column, self._key_hash + F.col(output_column)
        )


def _target_rows_per_slice(df: DataFrame, total: int) -> int:
    conf = df.sparkSession.conf
    num_slices = min(
        MAX_SLICES,
        _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
    )
    return max(
        int(conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS))),
        math.ceil(total / num_slices),
    )


def _point(*parts: Column | str) -> Column:
    """Combine columns into a struct that serves as a composite sort key."""
    columns = (F.col(part) if isinstance(part, str) else part for part in parts)
    return F.struct(
        *(column.alias(f"part{index}") for index, column in enumerate(columns))
    )


def _sample_points(
    df: DataFrame, sort_key: Column, rows_per_slice: int
) -> tuple[list[tuple], int]:
    """Return a sorted sample of sort keys and the number of samples per slice. `MAX_SLICES` bounds the sample size."""
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sampled_rows = df.sample(stride / rows_per_slice, seed=0).select(sort_key).collect()
    return sorted(tuple(row[0]) for row in sampled_rows), stride


def _add_boundary_index(
    df: DataFrame, output_column: str, sort_key: Column, boundaries: list[tuple]
) -> DataFrame:
    """Add the number of sorted boundaries at or before each row's sort key, using binary search; 0 for a null key."""
    key_type = df.select(sort_key).schema[0].dataType.toNullable()
    boundary_array = F.from_json(
        F.lit(
            json.dumps([dict(zip(key_type.names, boundary)) for boundary in boundaries])
        ),
        ArrayType(key_type),
    )
    steps = F.lit(
        [2**bit for bit in reversed(range(len(boundaries).bit_length() or 1))]
    )
    search_key = F.col(output_column)

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(boundary_array, index + step) <= search_key, index + step
        ).otherwise(index)

    boundary_index = F.when(search_key.isNull(), 0).otherwise(
        F.aggregate(steps, F.lit(0), advance_index)
    )
    return df.withColumn(output_column, sort_key.cast(key_type)).withColumn(
        output_column, boundary_index
    )
