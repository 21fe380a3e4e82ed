"""Predefined corpus jobs with production settings. Each takes a Spark session and a directory of input tables.

The directory contains `documents` (doc_id, text, source), `pages` (page_id, url, html), `benchmark` (item_id, text)
and `labels` (doc_id, quality, toxic).
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    decontamination,
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    pages,
    quality,
    simhash,
    tokens,
    toxicity,
    warc,
)
from cardwatch.llm.archive import Archive
from cardwatch.llm.documents import in_fold
from cardwatch.sources.folders import new_work_path

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
SCORE_THRESHOLD = 0.7
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]

# The fold held out from each model's training data, as (fold, number of folds).
QUALITY_HELD_OUT = (2, 4)
TOXICITY_HELD_OUT = (1, 3)
LANGUAGE_MODEL_HELD_OUT = (0, 10)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        load(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, excluding the held-out fold."""
    labels = _load_training_labels(
        spark, data_dir, "quality", in_fold(*QUALITY_HELD_OUT)
    )
    return quality.fit_quality(load(spark, data_dir, "documents"), labels)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pages in a content-addressed archive, restore them to WARC files, and describe the files' contents."""
    work_dir = new_work_path(spark, "pages")
    archive = Archive(spark, f"{work_dir}/archive")
    pages.archive_pages(
        load(spark, data_dir, "pages"), archive, datetime.datetime.now(datetime.UTC)
    )
    warc.write_warc(archive.restore(), f"{work_dir}/warc")
    return pages.describe_pages(warc.read_warc(spark, f"{work_dir}/warc"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest ID in each group as kept."""
    return exact_dedup.find_exact_duplicate_groups(load(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    scores = quality.score_quality(
        load(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return _select_predictions(scores, in_fold(*QUALITY_HELD_OUT))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag context overflow. The tokenizer path defaults to TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = tokens.count_tokens(
        load(spark, data_dir, "documents"),
        tokens.BytePairEncoding.from_file(tokenizer_path),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, including the matched items and their positions."""
    report = decontamination.find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "matches",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of earlier lines in the corpus."""
    return line_dedup.dedup_lines(load(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix weighted by source."""
    docs = load(spark, data_dir, "documents")
    return mixing.allocate_copies(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a corpus n-gram model and an exact unigram baseline."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_HELD_OUT)
    model = language_model.fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.vocabulary.total).cast("bigint").alias("train_tokens")
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_HELD_OUT)
    model = toxicity.fit_toxicity(
        docs, _load_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


JOBS = {
    job.__name__: job
    for job in (
        warc_round_trip,
        exact_duplicates,
        quality_scores,
        token_counts,
        benchmark_contamination,
        deduplicated_lines,
        source_mix,
        near_duplicates,
        language_model_scores,
        toxicity_scores,
    )
}
