"""A content-addressed archive of WARC records.

An archive is a directory with two tables. `payloads` stores deduplicated payloads keyed by SHA-256. `headers` stores
each record's raw header and payload digest. Joining them restores the original records byte for byte. Writes check for
digest collisions, and reads verify each payload against its digest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.joins import join_salted
from cardwatch.sources.folders import releasing_shuffles


def digest_of(payload: Column | str) -> Column:
    return F.unhex(F.sha2(payload, 256))


def bytes_or_empty(data: Column | str) -> Column:
    return F.coalesce(data, F.lit(b""))


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    path: str

    def store(self, records: DataFrame) -> None:
        """Write a new archive from `head` and `payload` rows, keeping duplicates and storing nulls as empty bytes."""
        payload = bytes_or_empty("payload")
        self.store_parts(
            records.select(bytes_or_empty("head"), digest_of(payload)),
            records.select(payload),
        )

    def store_parts(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Write a new archive from (head, digest) rows and the payloads they reference, which may contain duplicates.

        Headers are written last, so a readable archive always has all its payloads.
        """
        deduplicated = (
            payloads.toDF("payload")
            .distinct()
            .select(digest_of("payload").alias("digest"), "payload")
        )
        with releasing_shuffles(self.spark):
            deduplicated.write.parquet(f"{self.path}/payloads", compression="zstd")
            if (
                not self.payloads()
                .groupBy("digest")
                .count()
                .filter("count > 1")
                .isEmpty()
            ):
                raise RuntimeError("two different payloads have the same SHA-256")
            headers.toDF("head", "digest").write.parquet(
                f"{self.path}/headers", compression="zstd"
            )

    def headers(self) -> DataFrame:
        return self.spark.read.schema("head binary, digest binary").parquet(
            f"{self.path}/headers"
        )

    def payloads(self) -> DataFrame:
        return self.spark.read.schema("digest binary, payload binary").parquet(
            f"{self.path}/payloads"
        )

    def restore(self) -> DataFrame:
        """Return the records as unordered `head` and `payload` rows. A missing or corrupt payload raises an error."""
        joined = join_salted(self.headers(), self.payloads(), ["digest"], "left")
        payload = bytes_or_empty("payload")
        integrity_error = F.raise_error(
            F.concat(F.lit("missing or damaged payload "), F.lower(F.hex("digest")))
        )
        verified_payload = F.when(
            digest_of(payload) == F.col("digest"), payload
        ).otherwise(integrity_error)
        return joined.select("head", verified_payload.alias("payload"))
