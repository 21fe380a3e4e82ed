"""Toxicity scoring with a weighted lexicon, either handwritten or learned from labelled documents.

A text's raw score is the total weight of its lexicon hits divided by its word count. A single offensive word in a
long text therefore has little effect, and the same hit rate scores similarly at any length.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cardwatch.llm import ragged
from cardwatch.llm.lexicon import Lexicon, fold
from cardwatch.llm.supervised import SigmoidCalibrator, sample_labelled_documents
from cardwatch.sources.folders import materialize

# Everyday English phrases that use an insult in a harmless sense.
HARMLESS_PHRASES = (
    "clown fish",
    "dumb luck",
    "garbage collection",
    "idiot proof",
    "soap scum",
    "trash can",
)

# Priors: the odds that a term is toxic, and the fraction of a toxic term's occurrences that are in toxic documents.
_PRIOR_ODDS = 0.001
_TOXIC_TERM_PRECISION = 0.9
_MAX_TERM_CHARS = 64


@dataclass(frozen=True)
class ToxicityConfig:
    """Training settings. The sample is limited to `max_examples` labelled documents and `max_bytes` of text.

    The lexicon holds up to `max_entries` words and stems, and up to as many learned exceptions on top of `exceptions`.
    `padding_words` is added to every word count so that a single hit does not dominate the score of a short text.
    """

    max_examples: int = 15_000
    max_bytes: int = 128 << 20
    max_entries: int = 20_000
    stem_lengths: tuple[int, ...] = (3, 4, 5, 6, 7, 8)
    padding_words: int = 100
    exceptions: tuple[str, ...] = HARMLESS_PHRASES
    min_exception_uses: int = 5


def _map_normalized_texts(
    func: Callable[[list[str]], object], return_type: str
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [func(fold(text.decode(errors="replace"))) for text in texts.to_pylist()],
            arrow_type,
        )

    return ragged.map_texts(map_batch, return_type)


def density(lexicon: Lexicon, padding_words: int) -> Column:
    """Return the total weight of the lexicon hits in a row's full `text`, divided by its padded word count."""

    def compute_density(words: list[str]) -> float:
        return sum(lexicon.hits(words).values()) / max(len(words) + padding_words, 1)

    return _map_normalized_texts(compute_density, "double")


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    padding_words: int
    sigmoid: SigmoidCalibrator

    def score(self) -> Column:
        """Return the probability that a row's full `text` is toxic."""
        logit = (
            self.sigmoid.slope * density(self.lexicon, self.padding_words)
            + self.sigmoid.intercept
        )
        return 1 / (1 + F.exp(-logit))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash. Otherwise, every word of a heavily duplicated text would appear toxic."""

    def trigram_minhash(words: list[str]) -> int:
        trigrams = (
            map(" ".join, zip(words, words[1:], words[2:]))
            if len(words) > 3
            else [" ".join(words)]
        )
        return min(zlib.crc32(trigram.encode()) for trigram in trigrams)

    grouped = examples.withColumn(
        "family", _map_normalized_texts(trigram_minhash, "bigint")
    ).groupBy("family", "label")
    return materialize(grouped.agg(F.min("text").alias("text")).drop("family"))


def _count_document_frequencies(examples: DataFrame, entries: Column) -> DataFrame:
    """Count the `toxic` and `clean` examples whose `entries` array contains each `entry`."""
    grouped = examples.select("label", F.explode(entries).alias("entry")).groupBy(
        "entry"
    )
    return grouped.agg(
        F.count_if("label").alias("toxic"), F.count_if(~F.col("label")).alias("clean")
    )


def _learn_weights(examples: DataFrame, config: ToxicityConfig) -> dict[str, float]:
    """Learn weights for the words and stems that are more likely toxic than not, given their document frequencies."""
    distinct_words = _map_normalized_texts(
        lambda words: list(set(words)), "array<string>"
    )
    freqs = materialize(
        _count_document_frequencies(examples, distinct_words)
        .where(F.length("entry") <= _MAX_TERM_CHARS)
        .withColumnRenamed("entry", "word")
    )
    totals = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    total_toxic, total_clean = freqs.select(totals).first()
    if not total_toxic or not total_clean:
        return {}
    base_rate = total_toxic / (total_toxic + total_clean)
    precision = base_rate + (1 - base_rate) * _TOXIC_TERM_PRECISION

    def log_odds[Count: (Column, float)](toxic: Count, clean: Count) -> Count:
        log_ratio = toxic * math.log(precision / base_rate) + clean * math.log(
            (1 - precision) / (1 - base_rate)
        )
        return log_ratio + math.log(_PRIOR_ODDS)

    lengths = F.filter(
        F.lit(list(config.stem_lengths)).cast("array<int>"),
        lambda size: size <= F.length("word"),
    )
    stems = F.transform(
        lengths, lambda size: F.concat(F.left("word", size), F.lit("*"))
    )
    entries = (
        freqs.withColumn("entry", F.explode(F.array_append(stems, F.col("word"))))
        .groupBy("entry")
        .agg(*totals)
    )
    logit = log_odds(F.col("toxic"), F.col("clean"))
    candidates = (
        entries.where(logit > 0)
        .orderBy(logit.desc(), "entry")
        .limit(config.max_entries)
        .collect()
    )

    # Process words first, then stems from longest to shortest. Score each stem only on counts not already covered.
    weights = {}
    covered_counts = defaultdict(lambda: np.zeros(2))
    for entry, *counts in sorted(
        candidates, key=lambda row: (row.entry.endswith("*"), -len(row.entry))
    ):
        toxic, clean = residual_counts = counts - covered_counts[entry]
        if log_odds(toxic, clean) > 0:
            weights[entry] = float(
                toxic / (toxic + clean) / (1 + math.exp(-log_odds(toxic, clean)))
            )
            for size in range(1, len(entry.rstrip("*")) + 1):
                covered_counts[entry[:size] + "*"] += residual_counts
    return weights


def _learn_exceptions(
    examples: DataFrame, lexicon: Lexicon, config: ToxicityConfig
) -> list[str]:
    """Find bigrams containing a hit that occur in at least `min_exception_uses` clean examples and no toxic ones."""

    def extract_hit_bigrams(words: list[str]) -> list[str]:
        starts = {
            start
            for hit in lexicon.hits(words)
            for start in (hit - 1, hit)
            if 0 <= start < len(words) - 1
        }
        return list({" ".join(words[start : start + 2]) for start in starts})

    bigram_freqs = _count_document_frequencies(
        examples, _map_normalized_texts(extract_hit_bigrams, "array<string>")
    )
    clean_bigrams = bigram_freqs.where(
        (F.col("toxic") == 0) & (F.col("clean") >= config.min_exception_uses)
    )
    candidates = clean_bigrams.where(F.length("entry") <= 2 * _MAX_TERM_CHARS)
    return [
        row.entry
        for row in candidates.orderBy(F.desc("clean"), "entry")
        .limit(config.max_entries)
        .collect()
    ]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a model on the documents listed in `labels` (`doc_id`, `label`); see `sample_labelled_documents`.

    If either class is missing, the lexicon is empty and every text scores the smoothed positive rate.
    """
    examples = _deduplicate_examples(
        sample_labelled_documents(docs, labels, config.max_examples, config.max_bytes)
    )
    weights = _learn_weights(examples, config)
    learned_exceptions = _learn_exceptions(
        examples, Lexicon(weights, config.exceptions), config
    )
    lexicon = Lexicon(weights, [*config.exceptions, *learned_exceptions])
    scored_rows = examples.select(
        density(lexicon, config.padding_words), "label"
    ).collect()
    densities, true_labels = np.array(sorted(scored_rows), float).reshape(-1, 2).T
    return ToxicityModel(
        lexicon, config.padding_words, SigmoidCalibrator.fit(densities, true_labels > 0)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, based only on its text. Null and empty texts count as having no hits."""
    return docs.select("doc_id", model.score().alias("score"))
