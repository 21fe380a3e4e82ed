"""Exact corpus token counts and a unigram baseline model with additive smoothing.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Tokens are identified by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import ragged, words
from cardwatch.llm.documents import text_or_empty
from cardwatch.operators.joins import join_salted
from cardwatch.sources.folders import materialize

END = np.uint64(1)
MAX_BROADCAST_TOKENS = 250_000
COUNTING_BYTES = 3 << 20


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes, offsets, vocabulary = words.split_words(texts, words.LOWER_CASE_TABLE)
    return np.insert(
        words.hash_words(vocabulary)[codes], offsets[1:], END
    ), offsets + np.arange(len(offsets))


def iter_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield the texts of single-column batches in chunks large enough for effective partial aggregation."""
    return (
        batch[0][chunk]
        for batch in batches
        for chunk in ragged.batch_slices(batch[0], COUNTING_BYTES)
    )


@dataclass(frozen=True)
class Unigrams:
    """Unigram statistics: a (`token`, `count`) table, the `total` token count and the number of `distinct` tokens.

    The number of tokens with a count above `rare_count` is within the broadcast limit (default `MAX_BROADCAST_TOKENS`).
    """

    counts: DataFrame
    total: int
    distinct: int
    rare_count: int

    def denominator(self, pseudocount: float) -> float:
        """Return the smoothed total, adding `pseudocount` for each distinct token and one out-of-vocabulary token."""
        return self.total + pseudocount * (self.distinct + 1)


def count_unigrams(
    docs: DataFrame, max_broadcast_tokens: int = MAX_BROADCAST_TOKENS
) -> Unigrams:
    """Count tokens across all rows. A null or empty text contributes only its end token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_batches(batches):
            yield pa.record_batch(
                list(np.unique_counts(tokenize(texts)[0].view(np.int64))),
                ["token", "count"],
            )

    partial_df = docs.select(text_or_empty().cast("binary")).mapInArrow(
        count_partition, "token bigint, count bigint"
    )
    counts = materialize(partial_df.groupBy("token").agg(F.sum("count").alias("count")))
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("tokens"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies, num_tokens = (column.to_numpy() for column in histogram.columns)
    rare_count = frequencies[np.cumsum(num_tokens) > max_broadcast_tokens].max(
        initial=0
    )
    return Unigrams(
        counts, int(frequencies @ num_tokens), int(num_tokens.sum()), int(rare_count)
    )


def compute_baseline_scores(
    docs: DataFrame, unigrams: Unigrams, pseudocount: float, keep_cols: list[str]
) -> DataFrame:
    """Return each row's `keep_cols`, `n_tokens`, `n_known` (in-vocabulary tokens) and `base_score` (log10 probability).

    Frequent tokens are looked up map-side in a broadcast table. Only the remaining tokens require a shuffle join.
    """
    is_rare = F.col("count") <= unigrams.rare_count
    tokens, counts = (
        column.to_numpy()
        for column in unigrams.counts.where(~is_rare).toArrow().columns
    )
    frequent_lookup = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(tokens), np.log10(1 + counts / pseudocount))
    )

    def look_up_tokens(texts: pa.Array) -> pa.Array:
        index, gains = frequent_lookup.value
        hashes, offsets = tokenize(texts)
        positions = index.get_indexer(hashes.view(np.int64))
        text_indices = ragged.parent_indices(offsets)
        is_frequent = positions >= 0
        return ragged.as_structs(
            n_tokens=np.diff(offsets),
            known=np.bincount(text_indices[is_frequent], minlength=len(texts)),
            gain=np.bincount(
                text_indices[is_frequent], gains[positions[is_frequent]], len(texts)
            ).astype(float),
            others=ragged.as_lists(
                hashes[~is_frequent].view(np.int64),
                text_indices[~is_frequent],
                len(texts),
            ),
        )

    lookup_col = ragged.map_texts(
        look_up_tokens,
        "n_tokens bigint, known bigint, gain double, others array<bigint>",
    )
    df = docs.select(F.struct(*keep_cols).alias("carried"), lookup_col.alias("found"))
    df = materialize(
        df.select(F.monotonically_increasing_id().alias("row"), "carried", "found.*")
    )
    unmatched_tokens = df.select("row", F.explode("others").alias("token"))
    rare_scores = (
        join_salted(unmatched_tokens, unigrams.counts.where(is_rare), ["token"])
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("count") / pseudocount)).alias("rare_gain"),
        )
    )
    all_oov_score = F.col("n_tokens") * float(
        np.log10(pseudocount / unigrams.denominator(pseudocount))
    )
    return df.join(rare_scores, "row", "left").select(
        "carried.*",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
        (all_oov_score + F.col("gain") + F.zeroifnull("rare_gain")).alias("base_score"),
    )
