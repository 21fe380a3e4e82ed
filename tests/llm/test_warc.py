from __future__ import annotations

import datetime
import gzip
import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardwatch.llm import archive as archive_module
from cardwatch.llm import jobs, pages, warc
from cardwatch.llm.archive import Archive
from tests.llm.corpora import generate_prose, with_conflicting_columns
from tests.support import index_by

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORDS_SCHEMA = "head binary, payload binary"
FETCHED_AT = datetime.datetime(2025, 3, 4, 5, 6, 7, tzinfo=datetime.UTC)


def record(
    warc_headers: bytes, http_headers: bytes, payload: bytes
) -> tuple[bytes, bytes]:
    return (
        b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b"
        % (warc_headers, len(http_headers + payload), http_headers),
        payload,
    )


# Synthetic records with formatting that other WARC writers might produce.
THIRD_PARTY_RECORDS = [
    record(
        b"WARC-Type: warcinfo\r\nX-Folded: a\r\n  b\r\n", b"", b"software: none\r\n\r\n"
    ),
    record(
        b"Content-Type: application/http\r\n",
        b"HTTP/1.0 200 OK\nContent-Length: 1\n\n",
        b"\xff\x00\r\n\r\n",
    ),
    record(
        b"Content-Type: application/http\r\nX: \xe9\r\n",
        b"HTTP/1.1 304 Not Modified\r\n\r\n",
        b"",
    ),
    *[record(b"WARC-Type: resource\r\n", b"", b"\xff\x00\r\n\r\n")] * 2,
]


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, str(tmp_path / "archive"))


def round_trip(spark, tmp_path, archive, rows) -> list[tuple]:
    pages.archive_pages(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        archive,
        FETCHED_AT,
    )
    warc.write_warc(archive.restore(), str(tmp_path / "files"))
    metadata_df = pages.describe_pages(warc.read_warc(spark, str(tmp_path / "files")))
    return sorted((tuple(row)[:5] for row in metadata_df.collect()), key=repr)


def expected_row(
    page_id: int | None, html: str | None, refers_to: int | None = None
) -> tuple:
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, archive):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    large_html = generate_prose(200_000, 1)
    # Synthetic page whose content mimics a WARC record boundary.
    fake_boundary = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
    )
    cases = [
        (5, at_threshold, -1),
        (-1, at_threshold, None),
        (None, at_threshold, -1),
        (1, below_threshold, None),
        (2, below_threshold, None),
    ]
    cases += [
        (3, None, None),
        (4, "", None),
        (6, fake_boundary, None),
        (7, large_html, None),
        (7, large_html, None),
        (8, large_html, 7),
    ]
    cases += [(page_id, at_threshold, -1) for page_id in range(100, 400)]
    urls = [None, "http://a.example/ b\r\nWARC-Type: revisit", "http://ä.example/"]
    rows = [(page_id, urls[(page_id or 0) % 3], html) for page_id, html, _ in cases]
    assert round_trip(spark, tmp_path, archive, rows) == sorted(
        (expected_row(*case) for case in cases), key=repr
    )
    assert archive.payloads().count() == 5


def test_empty_input_produces_empty_archive(spark, tmp_path, archive):
    assert round_trip(spark, tmp_path, archive, []) == []


def test_third_party_records_round_trip_exactly_as_separate_gzip_members(
    spark, tmp_path, archive
):
    raw_records = [
        head + payload + b"\r\n\r\n" for head, payload in THIRD_PARTY_RECORDS
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(raw_records[:2]))
    (tmp_path / "in" / "packed.warc.gz").write_bytes(
        gzip.compress(b"".join(raw_records[2:]))
    )
    archive.store(warc.read_warc(spark, str(tmp_path / "in")))
    assert sorted(map(tuple, archive.restore().collect())) == sorted(
        THIRD_PARTY_RECORDS
    )
    assert archive.payloads().count() == 3

    warc.write_warc(archive.restore(), str(tmp_path / "out"))
    members = []
    remaining = b"".join(
        file.read_bytes() for file in (tmp_path / "out").glob("*.warc.gz")
    )
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert sorted(members) == sorted(raw_records)


def test_record_over_16_mib_round_trips(spark, tmp_path):
    head, payload = record(b"", b"", bytes(1 << 24))
    warc.write_warc(
        spark.createDataFrame([(head, payload)], RECORDS_SCHEMA), str(tmp_path / "out")
    )
    assert list(map(tuple, warc.read_warc(spark, str(tmp_path / "out")).collect())) == [
        (head, payload)
    ]


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS[0])[:-3])
    with pytest.raises(PySparkException, match=r"cut\.warc is not a sound WARC file"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_restore_detects_corrupted_payload(spark, tmp_path, archive):
    archive.store(spark.createDataFrame(THIRD_PARTY_RECORDS[:1], RECORDS_SCHEMA))
    # Simulate corruption by writing different bytes under the same digest.
    corrupted_table = pa.table(
        {"digest": [archive.payloads().first().digest], "payload": [b"altered"]}
    )
    pq.write_table(
        corrupted_table, tmp_path / "archive" / "payloads" / "altered.parquet"
    )
    with pytest.raises(PySparkException, match="damaged payload"):
        archive.restore().collect()


def test_store_rejects_digest_collisions(spark, archive, monkeypatch):
    monkeypatch.setattr(archive_module, "digest_of", lambda _: F.lit(b"same"))
    with pytest.raises(RuntimeError, match="same SHA-256"):
        archive.store(spark.createDataFrame(THIRD_PARTY_RECORDS, RECORDS_SCHEMA))


def test_job_returns_payload_digest_for_every_page(spark, data_dir):
    html_by_id = index_by("page_id", jobs.load(spark, data_dir, "pages"), "html")
    digests = index_by(
        "page_id", jobs.warc_round_trip(spark, data_dir), "payload_digest"
    )
    assert digests == {
        page_id: expected_row(page_id, html)[2] for page_id, html in html_by_id.items()
    }
