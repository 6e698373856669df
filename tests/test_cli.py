"""End-to-end CLI tests, from loading an empty warehouse to rendering the dashboard."""

import json
import uuid

import pyarrow.parquet as pq
import pytest

from snapmart.cli import main
from tests.hostile_data import write_tables
from tests.market import MARKET_SNAPSHOTS, at


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that uses a new namespace per call to simulate separate Spark applications."""

    def run_command(*argv) -> str:
        storage_args = [
            "--warehouse",
            tmp_path / "warehouse",
            "--namespace",
            f"n{uuid.uuid4().hex}",
        ]
        main(list(map(str, [*argv, *storage_args])))
        return capsys.readouterr().out

    return run_command


def test_commands_share_warehouse_state(run, tmp_path):
    # Synthetic feed page and landing file.
    page = (
        1,
        1,
        1,
        1,
        100,
        at("03-03 18:00"),
        200,
        '[{"id": "fed", "market_cap": 7.5}]',
    )
    write_tables(tmp_path, coin_snapshots=MARKET_SNAPSHOTS, feed_responses=[page])
    (tmp_path / "landing").mkdir()
    landing_record = {
        "coin_id": "landed",
        "market_cap": 100,
        "fetched_at": "2024-03-03T20:00:00Z",
    }
    (tmp_path / "landing" / "batch.ndjson").write_text(json.dumps(landing_record))

    responses_path = tmp_path / "feed_responses.parquet"
    backfill_path = tmp_path / "coin_snapshots.parquet"
    assert "Beta Two" in run(
        "run", "--responses", responses_path, "--backfill", backfill_path
    )
    assert "rows_loaded=0" in run("ingest-feed", "--responses", responses_path)
    assert "rows_loaded=1" in run("load-files", tmp_path / "landing")
    compact_output = run("compact", "--since", "2024-03-02", "--copy")
    assert (
        "raw_snapshots: folded 3 partitions" in compact_output
        and "8 distinct snapshots" in compact_output
    )
    with pytest.raises(SystemExit, match="differ"):
        run("verify")
    assert "dim_coin_history" in run("refresh")
    assert "current" in run("verify")
    assert "landed" in run("summary")
    assert "$2,400" in run("dashboard")
    assert "$1,900" in run("dashboard", "--day", "2024-03-01", "--panel", "scorecard")
    assert "Gamma rose 25.0%" in run("commentary", "daily", "--offline")
    assert "Kappa rose 4.0%" in run(
        "commentary", "watchlists", "--coins", "kappa", "--offline"
    )


def test_load_files_fails_when_all_rows_are_rejected_and_check_files_reports_reason(
    run, tmp_path, capsys
):
    (tmp_path / "landing").mkdir()
    # Synthetic file with a string in a numeric field.
    (tmp_path / "landing" / "batch.ndjson").write_text('{"price_usd": "high"}')
    with pytest.raises(SystemExit, match="Nothing could be loaded"):
        run("load-files", tmp_path / "landing")
    main(["check-files", str(tmp_path / "landing")])
    assert "bad_value" in capsys.readouterr().out


def test_run_fails_when_feed_is_rate_limited(run, tmp_path):
    # Synthetic HTTP 429 response from the feed.
    write_tables(
        tmp_path, feed_responses=[(1, 1, 1, 1, 100, at("03-03 18:00"), 429, "busy")]
    )
    with pytest.raises(SystemExit, match="Nothing could be loaded"):
        run("run", "--responses", tmp_path / "feed_responses.parquet")


def test_upkeep_fails_only_when_all_feed_runs_fail(run, tmp_path):
    # Synthetic feed pages: an HTTP 429, and a successful run with one valid and one invalid price.
    rate_limited_page = (1, 1, 1, 1, 100, at("03-03 18:00"), 429, "busy")
    coins = [{"id": "fed", "current_price": 2}, {"id": "free", "current_price": 0}]
    successful_page = (2, 2, 1, 1, 100, at("03-03 19:00"), 200, json.dumps(coins))
    responses_path = tmp_path / "feed_responses.parquet"
    write_tables(tmp_path, feed_responses=[rate_limited_page, successful_page])
    assert "folded=1" in run("upkeep", "--responses", responses_path, "--refresh")
    write_tables(tmp_path, feed_responses=[rate_limited_page])
    with pytest.raises(SystemExit, match="Every feed run was bad"):
        run("upkeep", "--responses", responses_path)

    assert "2 rows archived" in run("archive")
    assert "deleted" in run("repair")
    assert "current" in run("verify")
    assert "answer_count" in run(
        "publish", tmp_path / "model_replies.parquet", "--coins", "fed"
    )


def test_stream_processes_available_files_and_terminates(run, tmp_path):
    write_tables(tmp_path, coin_snapshots=MARKET_SNAPSHOTS)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "coin_snapshots.parquet").rename(tmp_path / "inbox" / "first.parquet")
    run("stream", "refresh", tmp_path / "inbox", "--checkpoint", tmp_path / "progress")
    assert "Beta Two" in run("summary")


def test_named_query_writes_parquet(spark, tmp_path):
    data_dir = write_tables(tmp_path, coin_snapshots=MARKET_SNAPSHOTS)
    main(["query", "available_dates", data_dir, "--out", str(tmp_path / "out")])
    assert pq.read_table(tmp_path / "out" / "available_dates").num_rows == 4
