"""Cross-batch state, stored as a table inside the query's checkpoint.

Spark's keyed state would route all of a key's rows in a batch through one Python task, and hold a hot card's
entire window in one state value. Storing plain rows instead lets a batch use the same JVM operators as a backfill,
including for hot keys. Batch N reads only what earlier batches wrote, so a replay sees the same state.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.joins import prefilter_by_batch_keys
from cardwatch.sources import folders
from cardwatch.sources.versioned import VersionedTable
from cardwatch.streaming.queries import Run, cached

IS_NEW = "is_new"
MIN_LAYERS = 8
BUCKET_BYTES = 16 << 20

_MAX_BUCKETS = 65_536


@dataclass(frozen=True)
class BatchState:
    """State for one batch: `past` holds the stored rows for its keys, and `remember` saves rows for later batches."""

    past: DataFrame
    remember: Callable[[DataFrame], None]


class KeyedStateStore:
    """A state table that each batch appends to, periodically compacted by `condense` to drop each key's obsolete rows.

    Compacted rows are bucketed by key hash, and a batch reads only the buckets for its own keys.
    Idle or lagging keys are not evicted unless `horizon_ms` is set, in which case rows expire once their `clock`
    is more than `horizon_ms` behind the oldest row of a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        run: Run,
        name: str,
        schema: str,
        key: Sequence[str],
        condense: Callable[[DataFrame], DataFrame],
        horizon_ms: int | None = None,
        clock: str = "clock_ms",
    ) -> None:
        self._spark = spark
        self._table = VersionedTable(spark, f"{run.checkpoint}/memory/{name}", schema)
        self._key = key
        self._condense = condense
        self._horizon_ms = horizon_ms
        self._clock = clock

    def seed(self, df: DataFrame) -> None:
        """Write the initial state. No-op if the state table already exists."""
        if not self._table.exists():
            self._table.replace(df, version=0)

    def read(self) -> DataFrame:
        """Return the compacted state for all keys."""
        layers = list(self._table.layers().values())
        return self._condense(
            self._table.read_layers(*self._base_folders(layers), *layers[1:])
        )

    @contextlib.contextmanager
    def recall(
        self, batch_df: DataFrame, batch_id: int, lookback_ms: int | None = None
    ) -> Iterator[BatchState]:
        """Yield the state for the keys in `batch_df`, which should be cached or materialized.

        Rows more than `lookback_ms` older than the batch's oldest row are excluded, but retained for later batches.
        """
        version = batch_id + 1
        layers = list(self._table.layers(before=version).values())
        is_unexpired = F.lit(True)
        if (
            self._horizon_ms is not None
            and (oldest_ms := batch_df.agg(F.min(self._clock)).first()[0]) is not None
        ):
            is_unexpired = F.col(self._clock) >= oldest_ms - self._horizon_ms

        def read_state(keys: DataFrame | None) -> DataFrame:
            return self._table.read_layers(
                *self._base_folders(layers, keys), *layers[1:]
            ).filter(is_unexpired)

        def write_state(df: DataFrame) -> None:
            new_state_df = df.select(*state_df.columns)
            if buckets := self._buckets_if_due(layers):
                self._file(
                    self._condense(read_state(None).union(new_state_df)),
                    version,
                    buckets,
                )
            else:
                self._table.append(new_state_df, version)

        state_df = read_state(batch_df)
        if not layers:
            yield BatchState(state_df, write_state)
            return
        with cached(self._own_past(state_df, batch_df, lookback_ms)) as batch_state_df:
            yield BatchState(batch_state_df, write_state)

    @contextlib.contextmanager
    def extended(
        self, batch_df: DataFrame, batch_id: int, lookback_ms: int | None = None
    ) -> Iterator[DataFrame]:
        """Save the batch's rows to the store and yield their union with the prior state for their keys."""
        with self.recall(batch_df, batch_id, lookback_ms) as state:
            state.remember(batch_df)
            yield union_with_state(batch_df, state.past)

    def _own_past(
        self, state_df: DataFrame, batch_df: DataFrame, lookback_ms: int | None
    ) -> DataFrame:
        if lookback_ms is None:
            return prefilter_by_batch_keys(
                state_df, batch_df, self._key, batch_df.count()
            )
        clock = F.col(self._clock)
        batch_row_count, oldest_ms = batch_df.agg(F.count("*"), F.min(clock)).first()
        if oldest_ms is not None:
            state_df = state_df.filter(
                clock.isNull() | (clock >= max(oldest_ms - lookback_ms, -(2**63)))
            )
        return prefilter_by_batch_keys(state_df, batch_df, self._key, batch_row_count)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._key), buckets)

    def _bucket_count(self, layer: str) -> int:
        names = (
            name
            for name in folders.list_names(self._spark, layer)
            if name.startswith("buckets=")
        )
        return int(next(names, "1").removeprefix("buckets="))

    def _base_folders(
        self, layers: Sequence[str], keys: DataFrame | None = None
    ) -> Sequence[str]:
        """Return the base layer's folders, pruned to the buckets that can contain `keys` if given."""
        if not layers or (buckets := self._bucket_count(layers[0])) == 1:
            return layers[:1]
        parent = f"{layers[0]}/buckets={buckets}"
        names = set(folders.list_names(self._spark, parent))
        if keys is not None:
            names &= {
                f"bucket={bucket}"
                for (bucket,) in keys.select(self._bucket(buckets)).distinct().collect()
            }
        return [f"{parent}/{name}" for name in names]

    def _buckets_if_due(self, layers: Sequence[str]) -> int | None:
        """Return the target bucket count if compaction is due, otherwise None.

        Compaction is due once rereading the unbucketed rows has cost about as much as a rewrite would.
        """
        if len(layers) < MIN_LAYERS:
            return None
        sizes = [folders.size_in_bytes(self._spark, layer) for layer in layers]
        unbucketed_bytes = sum(
            sizes[1:] if self._bucket_count(layers[0]) > 1 else sizes
        )
        return (
            min(sum(sizes) // BUCKET_BYTES + 1, _MAX_BUCKETS)
            if unbucketed_bytes * len(layers) >= sum(sizes)
            else None
        )

    def _file(self, df: DataFrame, version: int, buckets: int) -> None:
        if buckets == 1:
            self._table.replace(df, version)
        else:
            bucketed_df = df.withColumns(
                {"buckets": F.lit(buckets), "bucket": self._bucket(buckets)}
            )
            self._table.replace(
                bucketed_df.hint("rebalance", "bucket"),
                version,
                partition_by=["buckets", "bucket"],
            )


def union_with_state(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Union batch and state rows, flagging batch rows with `is_new`. Columns not stored are null in state rows."""
    tagged_state_df = state_df.withColumn(IS_NEW, F.lit(False))
    return batch_df.withColumn(IS_NEW, F.lit(True)).unionByName(
        tagged_state_df, allowMissingColumns=True
    )
