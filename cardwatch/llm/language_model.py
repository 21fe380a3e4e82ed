"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

All training n-grams are counted without pruning, so the filter grows with the corpus. Segments are broadcast up to a
size limit. N-grams that belong to the remaining segments are looked up through a shuffle, so scores do not depend on
how much of the filter was broadcast.

Each order is interpolated with the next lower order. The weight of a context grows with its count, up to a limit:

    P(word | context) = (count(context word) + prior * P(word | shorter context)) / (count(context) + prior)
    prior = prior_strength + prior_per_count * count(context)
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cardwatch.llm import bloom, ragged, words
from cardwatch.llm.documents import text_or_empty
from cardwatch.llm.unigrams import (
    END,
    Unigrams,
    compute_baseline_scores,
    count_unigrams,
    iter_text_batches,
    tokenize,
)
from cardwatch.operators.joins import SALT, add_salt, replicate_per_salt
from cardwatch.sources.folders import materialize

_BLOCK_BYTES = 4 << 20
_BYTES_PER_WORD = 5


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model settings. `pseudocount` smooths unigrams; `prior_strength` and `prior_per_count` smooth higher orders."""

    order: int = 2
    pseudocount: float = 0.1
    prior_strength: float = 10.0
    prior_per_count: float = 2.0
    ngrams_per_segment: int = 2_000_000
    max_broadcast_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if (
            min(
                self.order,
                self.pseudocount,
                self.prior_strength,
                self.ngrams_per_segment,
            )
            <= 0
        ):
            raise ValueError(
                "order, pseudocount, prior_strength and ngrams_per_segment must be positive"
            )
        if self.prior_per_count < 0:
            raise ValueError("prior_per_count must not be negative")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `segments` stores the Bloom filter as (`segment`, `words`) rows, omitting empty segments."""

    config: LanguageModelConfig
    vocabulary: Unigrams
    segments: DataFrame
    segment_count: int


class _Ngrams:
    """N-gram hashes for a batch of texts. An end token is prepended to each text as context for its first word."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        tokens, offsets = tokenize(texts)
        self.offsets = offsets + np.arange(len(offsets))
        self.by_order = list(
            words.ngram_hashes(
                np.insert(tokens, offsets[:-1], END), self.offsets, order
            )
        )
        self.is_token = np.ones(self.offsets[-1], bool)
        self.is_token[self.offsets[:-1]] = False

    def keys(self) -> np.ndarray:
        return np.concatenate(
            [hashes[in_bounds & self.is_token] for hashes, in_bounds in self.by_order]
        )


def fit_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count n-grams in all rows, including duplicates. Each segment is built by the task that aggregates its counts."""
    vocabulary = count_unigrams(docs)
    segment_count = vocabulary.total * config.order // config.ngrams_per_segment + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_batches(batches):
            keys, counts = np.unique(
                _Ngrams(texts, config.order).keys(), return_counts=True
            )
            yield ragged.pack(
                bloom.assign_segments(keys, segment_count),
                keys=keys,
                counts=counts.astype(np.uint32),
            )

    def build_segment(
        group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint64), np.empty(0)
        for batch in batches:
            keys, inverse = np.unique(
                np.append(keys, ragged.unpack(batch["keys"], np.uint64)),
                return_inverse=True,
            )
            counts = np.bincount(
                inverse, np.append(counts, ragged.unpack(batch["counts"], np.uint32))
            )
        yield pa.record_batch(
            {
                "segment": [group[0].as_py()],
                "words": [bloom.build_segment(keys, counts).tobytes()],
            }
        )

    counts_df = docs.select(text_or_empty().cast("binary")).mapInArrow(
        count, "slot bigint, keys binary, counts binary"
    )
    segments = materialize(
        counts_df.groupBy("slot").applyInArrow(
            build_segment, "segment bigint, words binary"
        )
    )
    return LanguageModel(config, vocabulary, segments, segment_count)


def _log10_probabilities(
    ngrams: _Ngrams,
    lookup_levels: Callable[[np.ndarray], np.ndarray],
    denominator: float,
    config: LanguageModelConfig,
) -> np.ndarray:
    (tokens, _), *higher_orders = ngrams.by_order
    levels = lookup_levels(tokens)
    probs = (bloom.dequantise(levels) + config.pseudocount) / denominator
    for hashes, in_bounds in higher_orders:
        # An n-gram cannot be more frequent than its prefix or suffix, so capping it corrects some filter overestimates.
        context_levels = np.roll(levels, 1) * in_bounds
        levels = np.minimum(levels, context_levels)
        candidates = np.flatnonzero(levels)
        levels[candidates] = np.minimum(
            levels[candidates], lookup_levels(hashes[candidates])
        )
        context_counts = bloom.dequantise(context_levels)
        prior = config.prior_strength + config.prior_per_count * context_counts
        probs = (bloom.dequantise(levels) + prior * probs) / (context_counts + prior)
    return np.add.reduceat(
        np.log10(np.minimum(probs, 1)) * ngrams.is_token, ngrams.offsets[:-1]
    )


def _collect_broadcast_segments(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Collect the leading segments that fit within the broadcast limit into a ragged array of 64-bit words."""
    size_table = model.segments.select("segment", F.octet_length("words")).toArrow()
    sizes = np.ones(model.segment_count, np.int64)
    sizes[size_table[0].to_numpy()] = size_table[1].to_numpy() // 8
    offsets = ragged.lengths_to_offsets(
        sizes[8 * np.cumsum(sizes) <= model.config.max_broadcast_bytes]
    )
    packed = np.zeros(offsets[-1], np.uint64)
    for segment, data in model.segments.where(
        F.col("segment") < len(offsets) - 1
    ).toLocalIterator(True):
        packed[offsets[segment] : offsets[segment + 1]] = np.frombuffer(data, np.uint64)
    return packed, offsets


@dataclass(frozen=True)
class _Scorer:
    """Executor-side state for scoring texts. `leading` is a broadcast of the filter's first segments."""

    config: LanguageModelConfig
    denominator: float
    segment_count: int
    leading: Broadcast

    def remote_keys(self, ngrams: _Ngrams) -> np.ndarray:
        """Return the sorted, distinct keys that belong to non-broadcast segments."""
        keys = np.sort(ngrams.keys())
        return keys[
            ragged.is_run_start(keys)
            & ~self._is_leading(bloom.assign_segments(keys, self.segment_count))
        ]

    def score(
        self, texts: pa.Array, remote_levels: np.ndarray | None = None
    ) -> pa.Array:
        """Return each text's log10 probability. `remote_levels` holds the levels for `remote_keys`, if any."""
        ngrams = _Ngrams(texts, self.config.order)
        # Release unused Arrow buffers to limit memory use, since each worker also holds its own copy of the filter.
        pa.default_memory_pool().release_unused()
        remote_index = pd.Index(
            [] if remote_levels is None else self.remote_keys(ngrams)
        )

        def lookup_levels(keys: np.ndarray) -> np.ndarray:
            inverse, keys = pd.factorize(keys)
            segment_ids = bloom.assign_segments(keys, self.segment_count)
            levels = np.zeros(len(keys), np.int8)
            is_local = self._is_leading(segment_ids)
            levels[is_local] = bloom.probe(
                *self.leading.value, segment_ids[is_local], keys[is_local]
            )
            if len(remote_index):
                levels[~is_local] = remote_levels[
                    remote_index.get_indexer(keys[~is_local])
                ]
            return levels[inverse]

        return pa.array(
            _log10_probabilities(ngrams, lookup_levels, self.denominator, self.config)
        )

    def _is_leading(self, segment: np.ndarray) -> np.ndarray:
        return segment < len(self.leading.value[1]) - 1


def _score_in_blocks(
    docs: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    """Score documents in blocks, first looking up each block's distinct keys in the non-broadcast segments.

    Keys are deduplicated per block, so frequent n-grams do not skew the load across segments. Each lookup returns one
    byte per key, in request order.
    """
    num_bytes = (
        docs.select(F.sum(F.octet_length("text") + _BYTES_PER_WORD)).first()[0] or 0
    )
    blocks = docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), num_bytes // _BLOCK_BYTES + 1)
    ).groupBy("block")
    # Replicate segments for larger inputs, so each replica serves about as many lookups as the n-grams it counted.
    num_salts = F.lit(
        num_bytes
        // _BYTES_PER_WORD
        // (model.segment_count * model.config.ngrams_per_segment)
        + 1
    )

    def build_requests(block: pa.Table) -> pa.Table:
        keys = scorer.remote_keys(
            _Ngrams(block["text"].combine_chunks(), scorer.config.order)
        )
        packed = pa.table(
            ragged.pack(bloom.assign_segments(keys, scorer.segment_count), keys=keys)
        )
        return packed.append_column("block", pa.repeat(block["block"][0], len(packed)))

    def probe(request_table: pa.Table, segment: pa.Table) -> pa.Table:
        data, offsets = ragged.to_ragged_bytes(request_table["keys"].combine_chunks())
        packed = np.frombuffer(
            segment["words"][0].as_py() if len(segment) else bytes(8), np.uint64
        )
        levels = bloom.probe(
            packed,
            np.array([0, len(packed)]),
            np.zeros(len(data) // 8, int),
            data.view(np.uint64),
        )
        packed_levels = ragged.as_binary(levels, offsets // 8).cast(pa.binary())
        return request_table.select(["block", "slot"]).append_column(
            "levels", packed_levels
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        levels = ragged.unpack(
            responses.sort_by("slot")["levels"].combine_chunks(), np.int8
        )
        return block.drop_columns("block").append_column(
            "score", scorer.score(block["text"].combine_chunks(), levels)
        )

    requests = add_salt(
        blocks.applyInArrow(build_requests, "slot bigint, keys binary, block bigint"),
        num_salts,
        ["block"],
    )
    segments = replicate_per_salt(
        model.segments.withColumnRenamed("segment", "slot"), num_salts
    ).groupBy("slot", SALT)
    levels = (
        requests.groupBy("slot", SALT)
        .cogroup(segments)
        .applyInArrow(probe, "block long, slot long, levels binary")
    )
    output_schema = StructType([*docs.schema, StructField("score", DoubleType())])
    return blocks.cogroup(materialize(levels).groupBy("block")).applyInArrow(
        score_block, output_schema
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, its log10 probability as `score`, and the exact unigram baseline columns.

    Null or empty text is scored as a single end token. Scores depend only on a row's text, not on its ID. A model
    trained on an empty corpus has only the unknown token in its vocabulary and scores every text as 0.
    """
    config, (packed, offsets) = model.config, _collect_broadcast_segments(model)
    broadcast_segments = docs.sparkSession.sparkContext.broadcast((packed, offsets))
    scorer = _Scorer(
        config,
        model.vocabulary.denominator(config.pseudocount),
        model.segment_count,
        broadcast_segments,
    )
    if len(offsets) - 1 == model.segment_count:
        scored = docs.select(
            "doc_id", "text", ragged.map_texts(scorer.score, "double").alias("score")
        )
    else:
        encoded = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        scored = materialize(
            _score_in_blocks(encoded, model, scorer).withColumn(
                "text", F.col("text").cast("string")
            )
        )
    return compute_baseline_scores(
        scored, model.vocabulary, config.pseudocount, ["doc_id", "score"]
    )
