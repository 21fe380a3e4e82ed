"""Store web pages as WARC records: a response record for each new payload and a revisit record for each duplicate."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.archive import Archive, digest_of, bytes_or_empty
from cardwatch.llm.warc import header_field
from cardwatch.operators.joins import join_salted
from cardwatch.sources.folders import materialize

MIN_REVISIT_BYTES = 100

_PAGE_ID_HEADER = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))


def _record_id(page: Column) -> Column:
    """Build a name-based UUID so that a page's record ID is stable across task retries and reruns."""
    md5_hex = F.md5(F.to_json(F.struct(page.alias("page"), "digest")))
    return F.regexp_replace(
        md5_hex, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    """Percent-encode whitespace to prevent header injection. Null and empty URLs become `about:blank`."""
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def archive_pages(
    pages: DataFrame,
    archive: Archive,
    fetched_at: datetime.datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Store a WARC record for each row of `page_id`, `url` and `html`; other columns are ignored.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest ID is stored as the response and the rest as revisits. Null IDs sort last,
    and ties are broken by URL. Rows that match on all three columns produce identical records.
    """
    payload = bytes_or_empty(F.col("html").cast("binary"))
    page_key = F.struct(F.isnull("page_id").alias("lacks_id"), "page_id", "url").alias(
        "page"
    )
    page_digests = materialize(
        pages.select(
            page_key,
            digest_of(payload).alias("digest"),
            F.octet_length(payload).alias("size"),
        )
    )
    originals = (
        page_digests.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("first"))
    )

    is_revisit = F.coalesce(F.col("page") != F.col("first"), F.lit(False))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page")),
        "WARC-Date": f"{fetched_at.astimezone(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target_uri(F.col("page.url")),
        _PAGE_ID_HEADER: F.col("page.page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.lower(F.hex("digest"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("first"))),
        "WARC-Refers-To-Target-URI": F.when(
            is_revisit, _target_uri(F.col("first.url"))
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    headers = join_salted(page_digests, originals, ["digest"], "left").select(
        F.concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary"),
        F.when(is_revisit, digest_of(F.lit(b""))).otherwise(F.col("digest")),
    )
    archive.store_parts(headers, pages.select(payload))


def describe_pages(records: DataFrame) -> DataFrame:
    """Return page metadata for each response and revisit record.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`. Size and SHA-256
    are computed from the payload itself. For a revisit they come from the referenced response, and are null if that
    response is missing from `records`.
    """
    metadata = materialize(
        records.select(
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("original_id"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            F.struct(
                header_field(_PAGE_ID_HEADER).try_cast("bigint").alias("page_id"),
                F.octet_length("payload").cast("bigint").alias("payload_bytes"),
                F.sha2("payload", 256).alias("payload_digest"),
            ).alias("own"),
        )
    )
    responses, revisits = (
        metadata.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.groupBy(F.col("record_id").alias("original_id")).agg(
        F.min("own").alias("original")
    )
    resolved_revisits = join_salted(
        revisits, originals, ["original_id"], "left"
    ).withColumn("holder", F.col("original"))
    return resolved_revisits.unionByName(
        responses.withColumn("holder", F.col("own")), allowMissingColumns=True
    ).select(
        "own.page_id",
        "holder.payload_bytes",
        "holder.payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "url",
    )
