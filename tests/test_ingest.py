"""Tests for feed and file ingestion. All payloads, including malformed ones, are synthetic."""

import io
import json
import urllib.error
import urllib.request
import urllib.response
from datetime import datetime, timezone
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from snapmart.ingest.feed import ingest_responses, normalize_records, parse_payloads
from snapmart.ingest.files import bad_lines, validate_lines, ndjson_load
from snapmart.ingest.raw import (
    append_snapshots,
    compact_snapshots,
    with_batch_timestamp,
)
from snapmart.ingest.watchlists import build_page_requests, filter_by_watchlist
from snapmart.models.star import fct_prices
from snapmart.sources.feed import HttpTransport, PageResponse, market_feed_scan
from snapmart.sources.inputs import INPUT_SCHEMAS
from snapmart.sources.landing import read_files
from snapmart.sources.recorded_feed import replay_feed
from snapmart.tables import RAW, RAW_COMPACTED, REJECTED_FILES, REJECTED_RESPONSES
from tests.compare import assert_same_rows, collect_column, collect_rows
from tests.market import MARKET_SNAPSHOTS, at, create_df

PAYLOAD = json.dumps(
    [
        {
            "id": "alpha",
            "name": "Alpha",
            "symbol": "alp",
            "current_price": 100,
            "market_cap": 1000,
            "market_cap_rank": 2,
            "total_volume": 10,
            "price_change_percentage_24h": 0.5,
            "price_change_24h": 999,
            "extra": {"id": "ignored"},
        },
        {"id": "omega", "name": 7, "current_price": 0.25, "market_cap": None},
    ]
)


def responses(spark, *pages):
    rows = [
        (i, run_id, 1, i, 100, at(f"03-01 12:0{i}"), status, body)
        for i, (run_id, status, body) in enumerate(pages)
    ]
    return create_df(spark, rows, INPUT_SCHEMAS["feed_responses"])


def test_normalize_records_uses_percentage_change_and_nulls_missing_fields(spark):
    records_df = parse_payloads(create_df(spark, [(PAYLOAD,), ("[]",)], "body string"))
    assert_same_rows(
        normalize_records(records_df),
        [
            ("alpha", "Alpha", "alp", 100.0, 1000.0, 2, 10.0, 0.5),
            ("omega", "7", None, 0.25, None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "body", ["[{", '{"status": 429}', '[{"current_price": "n/a"}]', None]
)
def test_strict_parsing_raises_on_invalid_payload(spark, body):
    with pytest.raises(PySparkException, match="Not an array of feed records"):
        parse_payloads(create_df(spark, [(body,)], "body string")).collect()


def test_batch_timestamp_is_constant_across_actions(spark):
    timestamps_df = (
        with_batch_timestamp(spark.range(100)).select("fetched_at").distinct()
    )
    assert len(collect_rows(timestamps_df)) == 1 and collect_rows(
        timestamps_df
    ) == collect_rows(timestamps_df)


def test_failed_page_quarantines_entire_run(spark, warehouse):
    pages = [(1, 200, PAYLOAD), (1, 200, "[]"), (2, 200, PAYLOAD), (2, 429, "busy")]
    report = ingest_responses(warehouse, responses(spark, *pages))
    assert (report.rows_loaded, report.rejected) == (2, 2)
    assert_same_rows(
        warehouse.read(RAW).select("coin_id", "fetched_at", "source"),
        [("alpha", at("03-01 12:01"), "run:1"), ("omega", at("03-01 12:01"), "run:1")],
    )
    assert_same_rows(
        warehouse.read(REJECTED_RESPONSES).select(
            "run_id", "verdict", "body", "load_id"
        ),
        [(2, "ok", PAYLOAD, report.load_id), (2, "http_error", "busy", report.load_id)],
    )
    rerun_report = ingest_responses(warehouse, responses(spark, *pages))
    assert (rerun_report.rows_loaded, rerun_report.rejected) == (0, 0)


def test_ingest_preserves_existing_rows_and_skips_loaded_runs(spark, warehouse):
    append_snapshots(warehouse, create_df(spark, MARKET_SNAPSHOTS))
    ingest_responses(warehouse, responses(spark, (1, 200, PAYLOAD), (2, None, None)))
    rerun_report = ingest_responses(
        warehouse, responses(spark, (1, 200, PAYLOAD), (2, 200, PAYLOAD))
    )
    assert rerun_report.rows_loaded == 2
    assert warehouse.read(RAW).count() == len(MARKET_SNAPSHOTS) + 4


def test_watchlists_are_paginated_and_each_page_is_fetched_once(spark, warehouse):
    watchlist_rows = [(1, "a, b,,a,c"), (2, "x,y,down"), (3, None)]
    watchlists_df = create_df(spark, watchlist_rows, INPUT_SCHEMAS["watchlists"])
    calls = spark.sparkContext.accumulator(0)

    def fake_transport(request):
        calls.add(1)
        ids = request["ids"].split(",")
        now = datetime.now(timezone.utc)
        if "down" in ids:
            return PageResponse(now, None, None)
        return PageResponse(now, 200, json.dumps([{"id": coin_id} for coin_id in ids]))

    requests_df = build_page_requests(watchlists_df, "noon", per_page=2)
    responses_df = market_feed_scan(requests_df, fake_transport, parallel_calls=2)
    report = ingest_responses(warehouse, responses_df)
    assert (report.rows_loaded, report.rejected, calls.value) == (3, 2, 4)
    assert collect_column(warehouse.read(RAW), "coin_id") == ["a", "b", "c"]


def test_replay_feed_returns_latest_recorded_response_per_page(spark):
    recorded_df = responses(spark, (1, 200, "[]"), (1, 200, PAYLOAD), (1, 429, "🚦"))
    stale_df = recorded_df.withColumns(
        {"received_at": lit(at("02-01")), "body": lit("stale")}
    )
    watchlists_df = create_df(
        spark, [(1, ",".join(map(str, range(201))))], INPUT_SCHEMAS["watchlists"]
    )
    responses_df = replay_feed(
        build_page_requests(watchlists_df, "noon"), recorded_df.union(stale_df)
    )
    assert_same_rows(
        responses_df.select("page", "http_status", "body"),
        [(1, 200, PAYLOAD), (2, 429, "🚦"), (3, None, None)],
    )


def test_http_transport_handles_success_http_errors_and_connection_errors(monkeypatch):
    def fake_urlopen(request, timeout):
        query = parse_qs(urlparse(request.full_url).query)
        if query["ids"] == ["busy"]:
            raise urllib.error.HTTPError(
                request.full_url, 429, "busy", {}, io.BytesIO(b"wait")
            )
        if query["ids"] == ["gone"]:
            raise urllib.error.URLError("no route")
        return urllib.response.addinfourl(
            io.BytesIO(json.dumps(query).encode()), {}, "", 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("https://feed.invalid/markets")
    success, throttled, unreachable = (
        transport({"ids": ids, "per_page": 5}) for ids in ("a,b&c", "busy", "gone")
    )
    params = json.loads(success.body)
    assert (success.http_status, params["ids"], params["vs_currency"]) == (
        200,
        ["a,b&c"],
        ["usd"],
    )
    assert (throttled[1:], unreachable[1:]) == ((429, "wait"), (None, None))


def test_files_are_fully_loaded_or_recorded_as_rejected(spark, warehouse, tmp_path):
    line = json.dumps(
        {"coin_id": "a", "price_usd": 2, "fetched_at": "2024-03-01T01:00:00+02:00"}
    )
    (tmp_path / "good +1%.ndjson").write_bytes(f"{line}\r\n\r\n{line}".encode())
    (tmp_path / "marked.ndjson").write_bytes(line.encode("utf-8-sig"))
    (tmp_path / "bad.ndjson").write_text(f"{line}\n\n{line[:-1]}\n")
    (tmp_path / "empty.ndjson").write_text("")
    for _ in range(2):
        report = ndjson_load(warehouse, str(tmp_path), "first")
        assert (report.rows_loaded, report.rejected) == (3, 1)
    assert_same_rows(
        warehouse.read(REJECTED_FILES), [("bad.ndjson", "bad_lines", 1, "first")]
    )
    assert_same_rows(
        warehouse.read(RAW).select("source", "fetched_at"),
        [
            (name, at("02-29 23:00"))
            for name in ["good +1%.ndjson"] * 2 + ["marked.ndjson"]
        ],
    )
    bad_lines_df = bad_lines(read_files(spark, str(tmp_path)))
    assert_same_rows(bad_lines_df, [("bad.ndjson", 3, "not_object", line[:-1])])
    ndjson_load(warehouse, str(tmp_path))
    assert warehouse.read(RAW).count() == 6


def test_hidden_files_are_recorded_as_rejected_once(warehouse, tmp_path):
    for name in ("a.json", "_b.json", ".c.json"):
        (tmp_path / name).write_text('{"coin_id": "a"}')
    (tmp_path / "_SUCCESS").touch()
    reports = [
        ndjson_load(warehouse, str(tmp_path), load_id)
        for load_id in ("first", "first", "next")
    ]
    assert [(report.rows_loaded, report.rejected) for report in reports] == [
        (1, 2),
        (1, 2),
        (1, 0),
    ]
    assert_same_rows(
        warehouse.read(REJECTED_FILES),
        [(name, "hidden_name", None, "first") for name in ("_b.json", ".c.json")],
    )


def test_accepts_only_valid_iso_8601_timestamps_with_offset(scattered):
    noon = at("03-01 12:00")
    expected = {
        "2024-03-01T12:00:00Z": noon,
        "2024-03-01T12:00Z": noon,
        "2024-03-01T17:30:00+05:30": noon,
        "2024-03-01T17:30:00+0530": noon,
        "2024-03-01T07:00:00-05": noon,
        "2024-03-01T12:00:00,5Z": at("03-01 12:00:00.5"),
        "2024-03-01T12:00:00.1234569Z": at("03-01 12:00:00.123456"),
        "20240301T120000Z": noon,
        "20240301T1730+0530": noon,
        "2024-03-01T12Z": noon,
        "2024-03-01T11.75-00:15": noon,
        "2024-03-01T12:00.5Z": at("03-01 12:00:30"),
        "2024-061T12:00:00Z": noon,
        "2024-W09-5T12Z": noon,
        "2025W011T00Z": at("12-30"),
        "2024-W53-1T12Z": None,
        "2023-366T12Z": None,
        "20240230T12Z": None,
        "2024-03-01T12:00:00": None,
        "2024-03-01T25:00:00Z": None,
        "2024-03-01T12:00:00Z\n": None,
        "today": None,
    }
    lines = [(text, json.dumps({"fetched_at": text})) for text in expected]
    validated_df = validate_lines(
        create_df(scattered, lines, "text string, line_text string")
    )
    assert_same_rows(
        validated_df.select("text", "fetched_at", "reason"),
        [(text, ts, None if ts else "bad_value") for text, ts in expected.items()],
    )


def test_filter_by_watchlist_matches_id_list_exactly(spark):
    filtered_df = filter_by_watchlist(
        create_df(spark, MARKET_SNAPSHOTS), ["delta", "Omega", "omega "]
    )
    assert collect_column(filtered_df, "coin_id") == ["delta"]


def test_compaction_is_idempotent_and_preserves_fact_rows(spark, warehouse):
    replayed_df = create_df(spark, MARKET_SNAPSHOTS + MARKET_SNAPSHOTS[:5])
    assert [compact_snapshots(warehouse, replayed_df) for _ in range(2)] == [
        len(MARKET_SNAPSHOTS)
    ] * 2
    assert (
        compact_snapshots(
            warehouse, replayed_df.filter(replayed_df.fetched_at > at("03-02"))
        )
        == 6
    )
    assert (
        sum(collect_column(warehouse.read(RAW_COMPACTED), "copies"))
        == len(MARKET_SNAPSHOTS) + 5
    )
    assert_same_rows(fct_prices(warehouse.read(RAW_COMPACTED)), fct_prices(replayed_df))
