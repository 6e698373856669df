"""Test streaming jobs with mid-batch interruptions and out-of-order or duplicate input."""

import json
import random
from functools import partial
from unittest.mock import patch

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from snapmart import tables
from snapmart.analytics.candles import hourly_candles
from snapmart.plans.refresh import read_summary, refresh_all
from snapmart.sources.inputs import read_input
from snapmart.sources.replay import split_by_arrival, stream_snapshots
from snapmart.sources.warehouse import Warehouse
from snapmart.streaming import alerts, live, loading
from snapmart.streaming.batches import Batch, Sink
from tests.compare import assert_same_rows, collect_column, reference_result
from tests.faults import with_read_counter, stopping_after_write_to
from tests.market import MARKET_SNAPSHOTS, at, create_df, quote


@pytest.fixture
def sink(warehouse, tmp_path) -> Sink:
    return Sink(warehouse, str(tmp_path / "progress"))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture(scope="module")
def shuffled(hostile):
    """Return two randomly ordered batches, where the second duplicates part of the first."""
    snapshots = pq.read_table(f"{hostile}/coin_snapshots.parquet")
    indices = random.Random(8).sample(range(snapshots.num_rows), snapshots.num_rows)
    return snapshots.take(indices[:1500]), snapshots.take(indices[1000:])


def run_with_interruptions(
    start_stream, sink, inbox, batches, fail_after_tables
) -> None:
    """Run batch one, interrupt batch two after each write in ``fail_after_tables``, then finish it."""

    def run_stream() -> None:
        start_stream(
            stream_snapshots(sink.warehouse.spark, str(inbox)), sink
        ).awaitTermination()

    pq.write_table(batches[0], inbox / "first.parquet")
    run_stream()
    pq.write_table(batches[1], inbox / "second.parquet")
    for table in fail_after_tables:
        with stopping_after_write_to(table):
            run_stream()
    run_stream()


def assert_sink_table_matches(sink, table, query_name: str, data_dir: str) -> None:
    expected = reference_result(query_name, data_dir)
    assert_same_rows(sink.warehouse.read(table).select(expected.column_names), expected)


def test_incremental_refresh_matches_full_rebuild(sink, inbox, shuffled, hostile):
    fail_after_tables = [tables.FCT_PRICES, tables.DIM_COIN_HISTORY]
    run_with_interruptions(
        loading.incremental_refresh, sink, inbox, shuffled, fail_after_tables
    )
    assert sink.warehouse.read(tables.RAW).count() == sum(
        batch.num_rows for batch in shuffled
    )
    assert_sink_table_matches(sink, tables.FCT_PRICES, "fct_prices", hostile)
    assert_sink_table_matches(sink, tables.DIM_COIN, "dim_coin_latest", hostile)
    assert_sink_table_matches(sink, tables.DIM_DATE, "dim_date", hostile)
    assert_sink_table_matches(
        sink, tables.DIM_COIN_HISTORY, "dim_coin_history", hostile
    )
    assert_same_rows(
        read_summary(sink.warehouse), reference_result("daily_summary", hostile)
    )


@pytest.mark.parametrize(
    ("start", "writes"),
    [
        (live.stream_latest_quotes, [tables.LATEST_QUOTES]),
        (
            live.stream_market_totals,
            [tables.MARKET_CONTRIBUTIONS, tables.MARKET_TOTALS],
        ),
        (live.stream_hourly_candles, [tables.PRICE_POINTS, tables.HOURLY_CANDLES]),
    ],
    ids=["latest quotes", "market totals", "hourly candles"],
)
def test_live_tables_do_not_double_count(sink, inbox, shuffled, hostile, start, writes):
    run_with_interruptions(start, sink, inbox, shuffled, writes)
    assert_sink_table_matches(sink, writes[-1], start.__name__, hostile)


def test_watchlist_alerts_are_not_duplicated(spark, sink, inbox, shuffled, hostile):
    watchlists = read_input(spark, hostile, "watchlists")
    start_stream = partial(alerts.stream_watchlist_alerts, watchlists=watchlists)
    run_with_interruptions(
        start_stream, sink, inbox, shuffled, [tables.WATCHLIST_ALERTS]
    )
    assert_sink_table_matches(
        sink, tables.WATCHLIST_ALERTS, "stream_watchlist_alerts", hostile
    )


def test_rank_alerts_are_written_exactly_once(sink, inbox, hostile):
    snapshots = pq.read_table(f"{hostile}/coin_snapshots.parquet")
    is_before_cutoff = pc.field("loaded_at") < at("01-20 00:00")
    batches = snapshots.filter(is_before_cutoff), snapshots.filter(~is_before_cutoff)
    fail_after_tables = [tables.RANK_ALERTS, tables.LAST_RANKS]
    run_with_interruptions(
        alerts.stream_rank_changes, sink, inbox, batches, fail_after_tables
    )
    assert_sink_table_matches(sink, tables.RANK_ALERTS, "stream_rank_changes", hostile)


def line(coin_id: str) -> str:
    return json.dumps({"coin_id": coin_id, "fetched_at": "2024-03-01T12:00:00Z"}) + "\n"


def test_each_file_is_ingested_exactly_once_across_restarts(sink, inbox):
    def run_stream() -> None:
        loading.stream_ingest(str(inbox), sink).awaitTermination()

    (inbox / "first").write_text(line("a") * 2)
    # Simulate a truncated file.
    (inbox / "broken").write_text(line("x") + line("y")[:9])
    run_stream()
    (inbox / "first again").write_text(line("a") * 2)
    with stopping_after_write_to(tables.RAW):
        run_stream()
    run_stream()
    sources = collect_column(sink.warehouse.read(tables.RAW), "source")
    assert sources == ["first"] * 2 + ["first again"] * 2
    assert collect_column(sink.warehouse.read(tables.REJECTED_FILES), "file_name") == [
        "broken"
    ]


def test_stream_compacts_loads_despite_interruption(warehouse, inbox, tmp_path):
    sink = Sink(warehouse, str(tmp_path / "progress"), settle_every=3)
    for coin in "abc":
        (inbox / coin).write_text(line(coin))
    original_settle = Warehouse.settle

    def compact_then_fail(*args, **kwargs):
        original_settle(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    failure_patch = patch.object(Warehouse, "settle", compact_then_fail)
    with failure_patch, pytest.raises(Exception, match="on purpose"):
        loading.stream_ingest(str(inbox), sink, files_per_batch=1).awaitTermination()
    loading.stream_ingest(str(inbox), sink, files_per_batch=1).awaitTermination()
    assert len(warehouse.read(tables.RAW).inputFiles()) == 1
    assert collect_column(warehouse.read(tables.RAW), "coin_id") == list("abc")
    refresh_all(warehouse)
    assert collect_column(read_summary(warehouse), "coin_id") == list("abc")


@pytest.mark.parametrize(
    ("update", "writes"),
    [
        (
            live.update_market_totals,
            [tables.MARKET_CONTRIBUTIONS, tables.MARKET_TOTALS],
        ),
        (live.update_hourly_candles, [tables.HOURLY_CANDLES]),
        (alerts.raise_rank_alerts, [tables.RANK_ALERTS, tables.LAST_RANKS]),
    ],
    ids=["market totals", "hourly candles", "rank alerts"],
)
def test_replayed_batch_does_not_rewrite_live_tables(spark, warehouse, update, writes):
    files_per_run = []
    for load_id in ("first", "replay"):
        update(Batch(warehouse, create_df(spark, MARKET_SNAPSHOTS), load_id))
        files_per_run.append(
            [set(warehouse.read(table).inputFiles()) for table in writes]
        )
    assert all(files_per_run[0]) and files_per_run[0] == files_per_run[1]


def test_running_stream_ingests_new_files(warehouse, inbox, tmp_path):
    sink = Sink(warehouse, str(tmp_path / "progress"), interval="100 milliseconds")
    query = loading.stream_ingest(str(inbox), sink)
    try:
        for expected_count, coin in enumerate("ab", start=1):
            (tmp_path / coin).write_text(line(coin))
            (tmp_path / coin).rename(inbox / coin)
            query.processAllAvailable()
            assert warehouse.read(tables.RAW).count() == expected_count
    finally:
        query.stop()


def test_split_by_arrival_preserves_order_and_keeps_equal_timestamps_together(spark):
    batches = split_by_arrival(create_df(spark, MARKET_SNAPSHOTS), "loaded_at", 3)
    batch_timestamps = [collect_column(batch, "loaded_at") for batch in batches]
    assert len(batch_timestamps) == 3 and sum(map(len, batch_timestamps)) == len(
        MARKET_SNAPSHOTS
    )
    assert all(
        earlier[-1] < later[0]
        for earlier, later in zip(batch_timestamps, batch_timestamps[1:])
    )


def test_only_hours_with_existing_price_points_are_checked_for_replays(
    spark, warehouse
):
    first_batch = [quote("a", "03-01 08:30", 2), quote("b", "03-01 08:30", 9)]
    second_batch = [
        first_batch[0],
        quote("a", "03-01 08:10", 3),
        *[quote("a", "03-02 08:00", 5)] * 2,
    ]
    live.update_hourly_candles(Batch(warehouse, create_df(spark, first_batch), "first"))
    with patch.object(
        live, "hourly_candles", wraps=live.hourly_candles
    ) as hourly_candles_spy:
        live.update_hourly_candles(
            Batch(warehouse, create_df(spark, second_batch), "second")
        )
    assert collect_column(hourly_candles_spy.call_args.args[0], "price_usd") == [
        2,
        2,
        3,
    ]
    assert_same_rows(
        warehouse.read(tables.HOURLY_CANDLES).drop("snapshot_date"),
        [
            ("a", at("03-01 08:00"), 3.0, 3.0, 2.0, 2.0, 2),
            ("b", at("03-01 08:00"), 9.0, 9.0, 9.0, 9.0, 1),
            ("a", at("03-02 08:00"), 5.0, 5.0, 5.0, 5.0, 1),
        ],
    )


def test_candle_update_scans_batch_once(spark, warehouse, tmp_path):
    invalid_quotes = [
        quote(None, "03-01 12:00"),
        *(quote("a", "03-01 12:00", price) for price in (None, 0)),
    ]
    null_ts_quote = (*MARKET_SNAPSHOTS[0][:-2], None, at("03-01 12:00"))
    first_batch = [*MARKET_SNAPSHOTS[::2], null_ts_quote]
    second_batch = [
        *MARKET_SNAPSHOTS,
        *MARKET_SNAPSHOTS[:2],
        *invalid_quotes,
        null_ts_quote,
    ]
    for load_id, rows in {
        "empty": [],
        "unusable": invalid_quotes,
        "first": first_batch,
    }.items():
        live.update_hourly_candles(Batch(warehouse, create_df(spark, rows), load_id))
    snapshots, get_rows_read = with_read_counter(
        create_df(spark, second_batch), tmp_path
    )
    live.update_hourly_candles(Batch(warehouse, snapshots, "second"))
    candles = warehouse.read(tables.HOURLY_CANDLES).drop("snapshot_date")
    assert_same_rows(candles, hourly_candles(create_df(spark, MARKET_SNAPSHOTS)))
    assert get_rows_read() == len(second_batch)


def test_candle_update_recovers_when_price_points_are_compacted_before_retry(
    spark, warehouse
):
    first_batch = [quote("a", "03-01 08:30")]
    second_batch = [quote("a", "03-01 09:30")]
    with patch.object(
        live, "hourly_candles", side_effect=AssertionError("no hour is shared")
    ):
        live.update_hourly_candles(
            Batch(warehouse, create_df(spark, first_batch), "first")
        )
        live.update_hourly_candles(
            Batch(warehouse, create_df(spark, second_batch), "second")
        )
    late_rows = [*first_batch, quote("a", "03-01 08:40", 2), quote("a", "03-02 08:00")]
    micro_batch = Batch(warehouse, create_df(spark, late_rows), "late")
    with stopping_after_write_to(tables.PRICE_POINTS):
        live.update_hourly_candles(micro_batch)
    warehouse.settle(tables.PRICE_POINTS)
    live.update_hourly_candles(micro_batch)
    candles = warehouse.read(tables.HOURLY_CANDLES).drop("snapshot_date")
    assert_same_rows(
        candles, hourly_candles(create_df(spark, second_batch + late_rows))
    )
