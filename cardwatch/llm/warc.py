"""Read and write WARC files as DataFrames of records.

Each record has two binary columns. `head` holds the raw WARC header and, for HTTP messages, the HTTP header, each
with its trailing blank line. `payload` holds the rest of the content block. Concatenating them gives the exact record.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources import folders

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 8 << 20
_CONTENT_LENGTH_PATTERN = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")


def header_field(name: str) -> Column:
    """Extract a WARC header field from `head`, or null if it is missing. HTTP header fields are ignored."""
    pattern = rf"(?i)\A(?:[^\r\n]++\r?\n)+?{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.col("head").cast("string"), pattern, 1), F.lit("")
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write one `.warc.gz` file per partition to a new directory. Each record is a gzip member, so readers can seek."""

    @F.arrow_udf("binary")
    def compress(raw_records: pa.Array) -> pa.Array:
        return pa.array(
            [_gzip_without_last_byte(record.as_buffer()) for record in raw_records],
            pa.binary(),
        )

    spark = records.sparkSession
    members = records.select(
        compress(F.concat("head", "payload", F.lit(_RECORD_END)))
        .cast("string")
        .alias("value")
    )
    with folders.releasing_shuffles(spark):
        members.write.text(path, compression="none", lineSep="\0")
    for name in folders.list_names(spark, path):
        if name.endswith(".txt"):
            folders.rename(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )


def _gzip_without_last_byte(record: pa.Buffer) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer's NUL line separator restores.

    Spark's text writer commits safely to any file system, but appends a separator to each row. A gzip member ends with
    the high byte of its uncompressed size, which is zero below 16 MiB. Larger members are followed by an empty one.
    """
    member = zlib.compress(record, wbits=_GZIP_WBITS)
    return (member + zlib.compress(b"", wbits=_GZIP_WBITS) if member[-1] else member)[
        :-1
    ]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped WARC files under `path`. A corrupt file raises an error with its path.

    Each task loads one raw file into memory at a time, limiting files to 2 GB, and decompresses it record by record.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                try:
                    yield from _batch_records(_parse_records(content.as_buffer()))
                except (ValueError, EOFError, OSError, zlib.error) as error:
                    raise ValueError(
                        f"{file_path} is not a sound WARC file: {error}"
                    ) from error

    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select("path", "content").mapInArrow(
        parse_files, "head binary, payload binary"
    )


def _parse_records(content: pa.Buffer) -> Iterator[tuple[bytes, bytes]]:
    source = pa.BufferReader(content)
    stream = io.BufferedReader(
        gzip.open(source) if bytes(content[:2]) == _GZIP_MAGIC else source
    )
    for version_line in stream:
        if version_line.isspace():
            continue
        lines = [version_line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not version_line.startswith(b"WARC/") or not (
            length_match := _CONTENT_LENGTH_PATTERN.search(header)
        ):
            raise ValueError("a record lacks its version or its length")
        if len(block := stream.read(int(length_match[1]))) < int(length_match[1]):
            raise ValueError("the last record is cut short")
        blank_line_match = _HTTP_CONTENT_TYPE_PATTERN.search(
            header
        ) and _BLANK_LINE_PATTERN.search(block)
        payload_start = blank_line_match.end() if blank_line_match else 0
        yield header + block[:payload_start], block[payload_start:]


def _batch_records(records: Iterator[tuple[bytes, bytes]]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for head, payload in records:
        buffer.append({"head": head, "payload": payload})
        buffered_bytes += len(head) + len(payload)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
