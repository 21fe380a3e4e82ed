"""Join helpers that handle data skew and never broadcast a DataFrame of unknown size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 2_000_000
SALT = "_salt"

_MIN_ROWS_PER_SALT = 64
_SALTS_PER_PARTITION = 4
_MAX_SALTS = 16_384
_SAMPLES_PER_SALT = 16


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key, typically its own aggregate.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the same key, before or after, would prevent it.
    Adding the key's hash to the join keys gives the join its own partitioning.
    """
    key_hash = F.xxhash64(*keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def salt_count_per_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets per key that keeps each bucket well below an average shuffle partition.

    Hot keys are detected from a bounded sample and embedded in the plan as literals. The sample affects only load
    balancing, not results. This makes two narrow passes over `df`, so it should be cheap to compute.
    """
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(
        row_count / min(_SALTS_PER_PARTITION * num_partitions, _MAX_SALTS),
        _MIN_ROWS_PER_SALT,
    )
    if row_count < 2 * rows_per_salt:
        return F.lit(1)
    key_hash = F.xxhash64(*keys)
    sample = (
        df.select(key_hash).sample(_SAMPLES_PER_SALT / rows_per_salt, seed=1).collect()
    )
    key_counts = Counter(hashed for (hashed,) in sample).most_common()
    hot_keys = {
        hashed: count // _SAMPLES_PER_SALT
        for hashed, count in key_counts
        if count >= 2 * _SAMPLES_PER_SALT
    }
    if not hot_keys:
        return F.lit(1)
    salt_counts = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<bigint>"), F.lit(list(hot_keys.values()))
    )
    return F.when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(1)


def add_salt(
    df: DataFrame, num_salts: Column, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add a salt column by hashing `spread_by` (all columns by default), so it is deterministic across retries."""
    return df.withColumn(SALT, F.pmod(F.hash(*(spread_by or df.columns)), num_salts))


def replicate_per_salt(lookup: DataFrame, num_salts: Column) -> DataFrame:
    """Replicate each row once for every salt value of its key."""
    return lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner or left join that salts the hot keys of `df`, without relying on adaptive query execution."""
    num_salts = salt_count_per_key(df, keys)
    return (
        add_salt(df, num_salts, spread_by)
        .join(replicate_per_salt(lookup, num_salts), [*keys, SALT], how)
        .drop(SALT)
    )


def prefilter_by_batch_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str], batch_size: int
) -> DataFrame:
    """Keep rows whose key occurs in a batch of known size. Hash collisions may let a few extra rows through.

    A small batch is broadcast, at eight bytes per key, to avoid shuffling the much larger `df`.
    """
    key_hash = F.xxhash64(*keys)
    batch_hashes = batch.select(key_hash.alias("_wanted"))
    batch_hashes = (
        F.broadcast(batch_hashes)
        if batch_size <= MAX_BROADCAST_KEYS
        else batch_hashes.distinct()
    )
    return df.join(batch_hashes, key_hash == F.col("_wanted"), "left_semi")
