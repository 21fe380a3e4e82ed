"""From raw documents to a training mix, in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table folder described in `cardwatch.llm.jobs`.
Every stage preserves all input columns, regardless of name, and returns an empty table for empty input. Null text is
treated as empty, a null `doc_id` sorts last, and a null source is treated as its own source.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import decontamination, jobs, line_dedup, mixing, quality, simhash
from cardwatch.session import build_session
from cardwatch.sources.folders import (
    releasing_shuffles,
    make_scratch_folder,
    scratch_scope,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a text-only classifier trained on the labelled documents in `sf_dir`."""
    return quality.drop_low_quality(
        docs, jobs.train_quality_model(spark, sf_dir), jobs.SCORE_THRESHOLD
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines (keeping the first), drop documents that lose every line, and recompute `n_chars`."""
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates form a cluster, as do all texts without words."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, jobs.load(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. `copy_no` numbers the copies of a document."""
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = jobs.load(spark, sf_dir, "documents")
    scratch_dir = make_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(), releasing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as NAME.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the mix, as Parquet"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
