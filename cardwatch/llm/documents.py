"""Helpers for building document keys and filtering rows by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a composite key that distinguishes documents with duplicate or null IDs. Sorts by `doc_id`, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each row's key as `doc`, with the original columns nested in `row` to avoid name collisions."""
    return docs.select(document_key().alias("doc"), F.struct("*").alias("row"))


def filter_by_document_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row for each document whose key is in `keys`."""
    return (
        with_document_key(docs)
        .join(keys.toDF("doc"), "doc", "left_semi")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ID string, modulo `num_folds`, equals `fold`. Null IDs belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
