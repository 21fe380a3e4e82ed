"""Detect benchmark contamination in training documents using suffix arrays over the training text.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for
every suffix of every benchmark item. The benchmark is broadcast in blocks of bounded size. The corpus is never
shuffled for the search, so duplicates and common passages cannot cause skew.

Words are runs of ASCII letters, digits and any non-ASCII characters. Only A-Z is lowercased for comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import ragged
from cardwatch.llm.documents import document_key
from cardwatch.llm.suffix_array import NO_SYMBOL, SuffixArray
from cardwatch.llm.words import (
    LOWER_CASE_UNPUNCTUATED_TABLE,
    TokenizedTexts,
    split_words,
)
from cardwatch.sources.folders import materialize

_BYTES_PER_ITEM = 32


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match settings. A match must span at least `window_words` words, or the entire item if it is shorter.

    The corpus is scanned once per block of roughly `block_bytes` of benchmark text.
    """

    window_words: int = 10
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.window_words < 1 or self.block_bytes < 1:
            raise ValueError("window_words and block_bytes must be positive")


def _longest_matches(
    index: SuffixArray, patterns: np.ndarray, offsets: np.ndarray, window: int
) -> list[np.ndarray]:
    """Return the item index, shard position and length of each item's maximal matches that meet the minimum length."""
    size = len(index.order)
    item_idx = ragged.parent_indices(offsets)
    min_lengths = np.minimum(np.diff(offsets) - 1, window)[item_idx]
    match_keys = np.empty(0, np.int64)
    lengths = np.empty(0, np.int64)
    for length, starts, low, high in index.search(patterns):
        valid = np.flatnonzero(min_lengths[starts] <= length)
        # Deduplicate ranges, since an item with repeated phrases matches the same range many times.
        valid = valid[
            np.unique(item_idx[starts[valid]] * size + low[valid], return_index=True)[1]
        ]
        counts = high[valid] - low[valid]
        keys = (
            np.repeat(item_idx[starts[valid]] * size, counts)
            + index.order[ragged.concat_ranges(low[valid], counts)]
        )
        if length <= window:
            new_keys = np.sort(
                keys[np.repeat(min_lengths[starts[valid]] == length, counts)]
            )
            insert_idx = np.searchsorted(match_keys, new_keys)
            match_keys = np.insert(match_keys, insert_idx, new_keys)
            lengths = np.insert(lengths, insert_idx, 0)
        lengths[np.searchsorted(match_keys, keys)] = length
    is_maximal = ragged.is_run_start(np.maximum.accumulate(match_keys + lengths))
    return [*np.divmod(match_keys[is_maximal], size), lengths[is_maximal]]


def _search_shard(
    texts: pa.Array, item_ids: pa.Array, items: TokenizedTexts, window: int
) -> pa.Array:
    shard = split_words(texts, LOWER_CASE_UNPUNCTUATED_TABLE)
    # End each document with a unique sentinel so that matches cannot cross document boundaries.
    sentinels = len(shard.vocabulary) + np.arange(len(texts))
    index = SuffixArray(np.insert(shard.codes, shard.offsets[1:], sentinels))
    item_to_shard_code = (
        pc.index_in(items.vocabulary, shard.vocabulary).fill_null(NO_SYMBOL).to_numpy()
    )
    patterns = np.insert(item_to_shard_code[items.codes], items.offsets[1:], NO_SYMBOL)

    matches = _longest_matches(
        index, patterns, items.offsets + np.arange(len(items.offsets)), window
    )
    item_idx, positions, lengths = np.stack(matches)[
        :, np.argsort(matches[1], kind="stable")
    ]
    doc_starts = shard.offsets + np.arange(len(shard.offsets))
    doc_idx = np.searchsorted(doc_starts, positions, "right") - 1
    records = ragged.as_structs(
        start=positions - doc_starts[doc_idx],
        length=lengths,
        item_id=item_ids.take(item_idx),
    )
    return ragged.as_structs(
        n_words=np.diff(shard.offsets),
        matches=ragged.as_lists(records, doc_idx, len(texts)),
    )


def _build_block_search(block: DataFrame, window: int) -> Column:
    table = block.toArrow()
    items = split_words(table["text"].combine_chunks(), LOWER_CASE_UNPUNCTUATED_TABLE)
    broadcast_items = block.sparkSession.sparkContext.broadcast(
        (table["item_id"].combine_chunks(), *items)
    )

    def search(texts: pa.Array) -> pa.Array:
        item_ids, *tokenized_fields = broadcast_items.value
        return _search_shard(texts, item_ids, TokenizedTexts(*tokenized_fields), window)

    match_schema = f"struct<start: bigint, length: bigint, item_id: {dict(block.dtypes)['item_id']}>"
    return ragged.map_texts(
        search, f"struct<n_words: bigint, matches: array<{match_schema}>>"
    )


def _iter_block_searches(
    benchmark: DataFrame, config: DecontaminationConfig
) -> Iterator[Column]:
    """Yield a struct column of `n_words` and `matches` for each benchmark block. Always yields at least one."""
    items = (
        benchmark.filter("text is not null")
        .select("item_id", F.col("text").cast("binary"))
        .distinct()
    )
    total_bytes = (
        items.select(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / config.block_bytes)
    for i in range(num_blocks):
        yield _build_block_search(
            items.filter(F.pmod(F.xxhash64("item_id", "text"), num_blocks) == i),
            config.window_words,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (matched words), distinct `item_ids`, `longest_match` and `matches` per row.

    `benchmark` must have `item_id` and `text` columns. Each match is a maximal verbatim run of words from one item,
    given as `start` (zero-based word offset in the document), `length` and `item_id`. Null texts have no words, and
    items with no words never match. Items with a null ID count toward `n_hit` but are excluded from `item_ids`.
    Results depend only on a row's text, not on its ID.
    """

    def run_search(search: Column) -> DataFrame:
        return docs.select(document_key().alias("doc"), search.alias("found")).select(
            "doc", "found.*"
        )

    searches = _iter_block_searches(benchmark, config)
    df = run_search(next(searches))
    for search in searches:
        hits = (
            materialize(run_search(search))
            .filter("size(matches) > 0")
            .select("doc", F.col("matches").alias("more"))
        )
        merged = F.concat("matches", F.coalesce("more", F.array()))
        df = materialize(
            df.join(hits.distinct(), "doc", "left").select(
                "doc", "n_words", merged.alias("matches")
            )
        )

    return df.withColumn("matches", F.sort_array("matches")).select(
        "doc.doc_id",
        "n_words",
        _count_covered_words(F.col("matches")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact("matches.item_id"))).alias(
            "item_ids"
        ),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
        "matches",
    )


def _count_covered_words(sorted_matches: Column) -> Column:
    def merge_interval(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        sorted_matches, F.struct(zero.alias("words"), zero.alias("end")), merge_interval
    )["words"]


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows with no benchmark match, preserving all columns."""
    for block_idx, search in enumerate(_iter_block_searches(benchmark, config)):
        # Materialize the remaining rows between blocks so that workers hold only one block in memory at a time.
        docs = (materialize(docs) if block_idx else docs).filter(
            F.size(search["matches"]) == 0
        )
    return docs
