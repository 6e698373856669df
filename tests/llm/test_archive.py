"""Tests for WARC records and the content-addressed archive. All pages and URLs are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from snapmart.llm import queries
from snapmart.llm.archive import ContentArchive
from snapmart.llm.warc import read_warc, write_warc
from tests.compare import assert_same_table
from tests.llm.corpus import to_multiset, reference_result, random_text, make_dataframe

CRAWL_TIME = datetime(2024, 3, 1, 12, tzinfo=UTC)
PAGE_HTML = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n".ljust(99, "x")
EDGE_CASE_PAGES = [
    (5, "https://a.example/5", PAGE_HTML),
    (3, "https://a.example/3", PAGE_HTML),
    (3, "https://a.example/3", PAGE_HTML),
    (None, "https://a.example/none", PAGE_HTML),
    (6, None, PAGE_HTML[:-1]),
    (7, "https://a.example/ 7\r\nPage-ID: 1", PAGE_HTML[:-1]),
    (8, "", None),
    (9, "https://a.example/9", ""),
    (10, "https://a.example/long", random_text(0, 200_000)),
]


def create_pages_df(spark, rows):
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
    )
    return make_dataframe(spark, schema, rows)


def parse_warc_record(record):
    """Validate a WARC record's framing and return its header fields and HTTP body."""
    header, _, remainder = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and len(fields) == len(lines)
    assert remainder[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    return fields, remainder[:-4].partition(b"\r\n\r\n")[2]


def build_external_warc_record(fields, block):
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def test_archives_edge_case_pages_as_response_and_revisit_records(scattered):
    archive = ContentArchive.scratch(scattered)
    archive.add_pages(create_pages_df(scattered, EDGE_CASE_PAGES), CRAWL_TIME)
    actual = []
    response_ids = set()
    referenced_ids = set()
    for row in archive.records().collect():
        fields, body = parse_warc_record(row.record)
        is_revisit = fields["WARC-Type"] == "revisit"
        assert body == (b"" if is_revisit else row.payload)
        assert row.payload_digest == hashlib.sha256(row.payload).hexdigest()
        assert fields["WARC-Payload-Digest"] == f"sha256:{row.payload_digest}"
        assert fields["WARC-Date"] == "2024-03-01T12:00:00Z"
        if is_revisit:
            referenced_ids.add(fields["WARC-Refers-To"])
        else:
            response_ids.add(fields["WARC-Record-ID"])
        actual.append(
            (fields.get("Page-ID"), row.payload, fields.get("Refers-To-Page-ID"))
        )
    assert to_multiset(actual) == to_multiset(
        (
            page_id and str(page_id),
            (html or "").encode(),
            "3" if page_id in (5, None) else None,
        )
        for page_id, _, html in EDGE_CASE_PAGES
    )
    assert len(referenced_ids) == 1 and referenced_ids < response_ids
    assert archive.payloads.read().count() == 4


def test_skewed_payload_is_deduplicated_and_restored_across_partitions(scattered):
    rows = [
        (page_id, None, PAGE_HTML if page_id % 4 else str(page_id))
        for page_id in range(2000)
    ]
    archive = ContentArchive.scratch(scattered)
    archive.add_pages(create_pages_df(scattered, rows[:1000]))
    archive.add_pages(create_pages_df(scattered, rows[1000:]))
    assert archive.payloads.read().count() == 501
    restored = (
        archive.records()
        .selectExpr("payload", "spark_partition_id() AS task")
        .collect()
    )
    assert to_multiset((row.payload.decode(),) for row in restored) == to_multiset(
        row[2:] for row in rows
    )
    assert max(to_multiset((row.task,) for row in restored).values()) < 1000


def test_warc_round_trip_preserves_record_bytes(spark, tmp_path):
    external_records = [
        build_external_warc_record(
            b"warc-type:warcinfo\r\nX-Folded: a\r\n  b\r\n", b"software: test\r\n"
        ),
        build_external_warc_record(
            b"WARC-Type: resource\r\nX-Bytes: \xff\xfe\r\n", bytes(range(256)) * 2
        ),
        build_external_warc_record(
            b"WARC-Type: revisit\r\nWARC-Payload-Digest: sha1:AAAA\r\n", b""
        ),
        build_external_warc_record(
            b"Content-Type: application/http\r\n", b"GET / HTTP/1.1\r\n\r\n\x00\x80"
        ),
    ]
    source_archive = ContentArchive.scratch(spark)
    source_archive.add_pages(create_pages_df(spark, EDGE_CASE_PAGES), CRAWL_TIME)
    expected = to_multiset(source_archive.records(), "record") + to_multiset(
        (record,) for record in external_records
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(external_records[:2]))
    (tmp_path / "in/members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, external_records[2:]))
    )
    source_archive.add_records(read_warc(spark, str(tmp_path / "in")))
    write_warc(source_archive.records(), str(tmp_path / "out"), records_per_file=3)
    target_archive = ContentArchive(spark, str(tmp_path / "second"), buckets=3)
    target_archive.add_records(read_warc(spark, str(tmp_path / "out")))
    assert to_multiset(target_archive.records(), "record") == expected
    assert to_multiset(target_archive.records()) == to_multiset(
        source_archive.records()
    )


def test_raises_on_corrupt_records_and_payloads(spark, tmp_path):
    # These records and this payload are intentionally corrupted.
    bad_digest_header = b"WARC-Payload-Digest: sha256:%b\r\n" % (b"0" * 64)
    (tmp_path / "false.warc").write_bytes(
        build_external_warc_record(bad_digest_header, b"text")
    )
    (tmp_path / "cut.warc").write_bytes(build_external_warc_record(b"", b"text")[:-5])
    archive = ContentArchive.scratch(spark)
    for name, expected_error in (("false", "Not the declared"), ("cut", "cut-off")):
        with pytest.raises(Exception, match=expected_error):
            archive.add_records(read_warc(spark, str(tmp_path / f"{name}.warc")))
    corrupt_payload_sql = "unhex(sha2('page', 256)) digest, xxhash64('pagE') checksum, binary('pagE') payload"
    archive.payloads.append_missing(spark.sql(f"SELECT {corrupt_payload_sql}"))
    archive.add_pages(create_pages_df(spark, [(1, None, "page")]))
    with pytest.raises(Exception, match="damaged payload"):
        archive.records().collect()


def test_empty_input_produces_no_records(spark):
    archive = ContentArchive.scratch(spark)
    assert archive.records().collect() == []
    archive.add_pages(create_pages_df(spark, []))
    assert archive.records().collect() == []


def test_archived_pages_matches_reference_sql(spark, regular, tmp_path):
    pages = queries.read_table(spark, regular, "pages")
    duplicate_pages = pages.where("page_id % 3 = 0").selectExpr(
        "page_id + 9000", "url", "html"
    )
    pages.union(duplicate_pages).toPandas().to_parquet(tmp_path / "pages.parquet")
    expected = reference_result("archived_pages", str(tmp_path), "pages")
    assert_same_table(queries.archived_pages(spark, str(tmp_path)).toArrow(), expected)
