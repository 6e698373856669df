"""Test rebuilds, merges and the end-to-end run with late data, duplicates and interruptions."""

import random
from unittest.mock import patch

from snapmart import sqltext
from snapmart.ingest.raw import append_snapshots
from snapmart.models import star
from snapmart.models.history import HISTORY_COLUMNS, build_resumable_history
from snapmart.plans import merge, queries, refresh
from snapmart.plans.end_to_end import feed_to_summary
from snapmart.sources.chat import OfflineChatModel
from snapmart.sources.inputs import INPUT_SCHEMAS
from snapmart.sources.warehouse import Warehouse
from snapmart.tables import (
    COMMENTARY,
    DIM_COIN,
    DIM_COIN_HISTORY,
    DIM_DATE,
    FCT_PRICES,
    RAW,
)
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    reference_result,
    run_reference_sql,
)
from tests.faults import with_read_counter, stopping_after_write_to
from tests.market import (
    FEB_28,
    FEB_29,
    EXPECTED_HISTORY,
    MAR_01,
    MAR_03,
    MARKET_SNAPSHOTS,
    EXPECTED_SUMMARY,
    at,
    create_df,
    quote,
)

# A duplicate, a quote with a null coin ID, and one with a null fetch timestamp.
EDGE_CASE_QUOTES = [
    MARKET_SNAPSHOTS[0],
    quote(None, "03-05 08:00"),
    (*MARKET_SNAPSHOTS[6][:-2], None, at("03-05 08:00")),
]


def assert_matches_full_rebuild(warehouse, rows: list[tuple]) -> None:
    snapshots = create_df(warehouse.spark, rows)
    expected_by_table = {
        FCT_PRICES: star.daily_snapshots(snapshots),
        DIM_COIN: star.dim_coin_latest(snapshots),
        DIM_DATE: star.dim_date(snapshots),
        DIM_COIN_HISTORY: build_resumable_history(star.fct_prices(snapshots)),
    }
    for table, expected in expected_by_table.items():
        assert_same_rows(warehouse.read(table).select(expected.columns), expected)


def test_refresh_recovers_from_interruption_without_rewriting_raw(spark, warehouse):
    refresh.refresh_all(warehouse, create_df(spark, [quote("stale", "05-05 00:00")]))
    append_snapshots(warehouse, create_df(spark, MARKET_SNAPSHOTS))
    raw_files = set(warehouse.read(RAW).inputFiles())
    with stopping_after_write_to(FCT_PRICES):
        refresh.refresh_all(warehouse)
    refresh.refresh_all(warehouse)
    assert_matches_full_rebuild(warehouse, MARKET_SNAPSHOTS)
    assert_same_rows(
        warehouse.read(DIM_COIN_HISTORY).select(*HISTORY_COLUMNS), EXPECTED_HISTORY
    )
    assert_same_rows(refresh.read_summary(warehouse), EXPECTED_SUMMARY)
    assert set(warehouse.read(RAW).inputFiles()) == raw_files


def test_summary_view_reflects_table_changes_and_keeps_coin_without_history(
    spark, warehouse
):
    refresh.refresh_all(warehouse, create_df(spark, MARKET_SNAPSHOTS))
    view_query = f"SELECT * FROM {warehouse.namespace}.daily_summary"
    assert_same_rows(spark.sql(view_query), EXPECTED_SUMMARY)
    history_without_kappa = warehouse.read(DIM_COIN_HISTORY).filter(
        "coin_id != 'kappa'"
    )
    warehouse.replace_table(DIM_COIN_HISTORY, history_without_kappa)
    expected = [
        (*row[:8], None, None) if row[0] == "kappa" else row for row in EXPECTED_SUMMARY
    ]
    assert_same_rows(spark.sql(view_query), expected)


def test_upsert_rewrites_only_date_partitions_with_newer_rows(spark, warehouse):
    refresh.rebuild_fact(warehouse, create_df(spark, MARKET_SNAPSHOTS))
    files_before = set(warehouse.read(FCT_PRICES).inputFiles())
    batch = [
        quote("alpha", "02-28 09:00", price=5),
        quote("alpha", "03-03 13:00", price=140),
        quote("kappa", "03-03 13:00", 3, 30, 6, 4),
        quote(None, "03-03 13:00"),
    ]
    assert_same_rows(
        merge.merge_fact_with_actions(warehouse, create_df(spark, batch)),
        [
            ("alpha", MAR_03, "updated"),
            ("kappa", MAR_03, "unchanged"),
            (None, MAR_03, "inserted"),
        ],
    )
    unchanged_files = files_before & set(warehouse.read(FCT_PRICES).inputFiles())
    assert unchanged_files == {path for path in files_before if str(MAR_03) not in path}
    assert merge.merge_fact_with_actions(warehouse, create_df(spark, batch)).isEmpty()
    merged = warehouse.read(FCT_PRICES).select(*star.FACT_COLUMNS)
    assert_same_rows(
        merged, star.fct_prices(create_df(spark, MARKET_SNAPSHOTS + batch))
    )


def test_rebuild_derives_dim_date_without_scanning_fact_table(spark):
    warehouse = Warehouse.scratch(spark, shards=3)
    refresh.rebuild_fact(warehouse, create_df(spark, [quote("stale", "05-05 00:00")]))
    for rows in ([], MARKET_SNAPSHOTS + EDGE_CASE_QUOTES):
        with patch.object(star, "dim_date", wraps=star.dim_date) as dim_date_spy:
            refresh.refresh_all(warehouse, create_df(spark, rows))
        assert not dim_date_spy.call_args.args[0].inputFiles()
        assert_matches_full_rebuild(warehouse, rows)


def test_merge_rewrites_only_changed_shards(spark):
    warehouse = Warehouse.scratch(spark, shards=32)
    models = (FCT_PRICES, DIM_COIN, DIM_COIN_HISTORY, DIM_DATE)
    existing_rows = [quote(f"coin-{i}", "03-01 08:00", rank=i) for i in range(1000)]
    refresh.refresh_all(warehouse, create_df(spark, existing_rows))

    def get_model_files() -> list[set[str]]:
        return [set(warehouse.read(table).inputFiles()) for table in models]

    files_before = get_model_files()
    batch = [quote(f"coin-{i}", "03-01 09:00", rank=i + 1) for i in range(10)]
    merge.merge_all(warehouse, create_df(spark, batch))
    files_after = get_model_files()
    assert all(
        len(old) == 32 and 0 < len(old - new) <= 10
        for old, new in zip(files_before, files_after[:3])
    )
    merge.merge_all(warehouse, create_df(spark, existing_rows + batch))
    assert get_model_files() == files_after and files_before[-1] == files_after[-1]
    assert_matches_full_rebuild(warehouse, existing_rows + batch)


def test_merge_scans_batch_only_for_fact_and_coin_dimension(spark, warehouse, tmp_path):
    existing_rows = MARKET_SNAPSHOTS[::2]
    batch = MARKET_SNAPSHOTS[1::2] + EDGE_CASE_QUOTES * 2
    refresh.refresh_all(warehouse, create_df(spark, existing_rows))
    snapshots, get_rows_read = with_read_counter(create_df(spark, batch), tmp_path)
    merge.merge_all(warehouse, snapshots)
    merge.merge_all(warehouse, create_df(spark, []))
    assert_matches_full_rebuild(warehouse, existing_rows + batch)
    assert get_rows_read() == 2 * len(batch)


def test_history_diff_does_not_rescan_history_table(spark, warehouse):
    refresh.rebuild_fact_and_history(warehouse, create_df(spark, MARKET_SNAPSHOTS))
    history_diff = merge._compute_history_diff(
        warehouse, create_df(spark, MARKET_SNAPSHOTS)
    )
    assert history_diff.isEmpty()
    assert set(history_diff.inputFiles()).isdisjoint(
        warehouse.read(DIM_COIN_HISTORY).inputFiles()
    )


def test_late_rows_merge_and_split_existing_history_versions(spark, warehouse):
    refresh.rebuild_fact_and_history(warehouse, create_df(spark, MARKET_SNAPSHOTS))
    files_before = warehouse.read(DIM_COIN_HISTORY).inputFiles()
    february_files = {path for path in files_before if "=2024-02" in path}
    rows = [
        quote("alpha", "03-01 18:00", rank=1),
        quote("kappa", "03-01 12:00", rank=8),
    ]
    late_snapshots = create_df(spark, rows)
    assert_same_rows(
        merge.merge_history(warehouse, late_snapshots),
        [
            ("alpha", 1, FEB_28, None, True, "updated"),
            ("alpha", 2, MAR_01, MAR_03, False, "deleted"),
            ("alpha", 1, MAR_03, None, True, "deleted"),
            ("kappa", 6, FEB_29, MAR_01, False, "updated"),
            ("kappa", 8, MAR_01, MAR_03, False, "inserted"),
            ("kappa", 6, MAR_03, None, True, "inserted"),
        ],
    )
    assert february_files and february_files <= set(
        warehouse.read(DIM_COIN_HISTORY).inputFiles()
    )
    assert merge.merge_history(warehouse, late_snapshots).isEmpty()


def test_merge_retry_drops_stale_month_partition(spark, warehouse):
    existing_rows = [quote("a", "01-10", rank=None), quote("a", "03-10")]
    late_rows = [quote("a", "02-10")]
    refresh.refresh_all(warehouse, create_df(spark, existing_rows))
    with patch.object(Warehouse, "_drop_partition"):
        merge.merge_all(warehouse, create_df(spark, late_rows))
    merge.merge_all(warehouse, create_df(spark, late_rows))
    assert_matches_full_rebuild(warehouse, existing_rows + late_rows)


def test_merging_out_of_order_batches_matches_full_rebuild(spark, warehouse):
    """Use 400 coins with few dates and ranks to cover nearly every pattern of gaps and nulls."""
    rng = random.Random(7)
    days = ["01-30", "01-31", "02-01", "02-02", "02-29", "03-01", "03-02"]

    def make_random_quote() -> tuple:
        coin_index = rng.randrange(400)
        fetched_at = f"{rng.choice(days)} 0{rng.randrange(3)}:00"
        rank = rng.choice([None, 1, 2])
        name = rng.choice("XY")
        return quote(
            f"c{coin_index}" if coin_index else None, fetched_at, rank=rank, name=name
        )

    batches = [
        [make_random_quote() for _ in range(size)] for size in (1500, 400, 400, 400)
    ]
    accumulated_rows = []
    for batch in [*batches, batches[1]]:
        accumulated_rows += batch
        merge.merge_all(warehouse, create_df(spark, batch))
        assert_matches_full_rebuild(warehouse, accumulated_rows)


def test_end_to_end_run_summarises_existing_and_new_rows(spark, data_dir):
    union_query = f"FROM coin_snapshots UNION ALL BY NAME FROM ({sqltext.statement('feed_ingest')})"
    raw = run_reference_sql(
        f"SET TimeZone = 'UTC'; {union_query}", data_dir
    ).drop_columns("snapshot_date")
    expected = reference_result("daily_summary", data_dir, coin_snapshots=raw)
    assert_same_table(queries.feed_to_summary(spark, data_dir).toArrow(), expected)


def test_end_to_end_run_recovers_from_interruption_after_each_stage(spark, warehouse):
    # Synthetic feed response.
    body = '[{"id": "delta", "name": "Delta", "symbol": "del", "market_cap_rank": 8}]'
    response_row = (1, 1, 1, 1, 100, at("03-03 18:00"), 200, body)
    responses = create_df(spark, [response_row], INPUT_SCHEMAS["feed_responses"])

    def run_pipeline():
        return feed_to_summary(
            warehouse, responses, OfflineChatModel(), create_df(spark, MARKET_SNAPSHOTS)
        )

    for table in (RAW, FCT_PRICES, COMMENTARY):
        with stopping_after_write_to(table):
            run_pipeline()
    assert run_pipeline().rows_loaded == 0
    assert (warehouse.read(RAW).count(), warehouse.read(COMMENTARY).count()) == (
        len(MARKET_SNAPSHOTS) + 1,
        1,
    )
    new_coin_row = ("delta", "Delta", "del", MAR_03, None, None, 8, None, MAR_03, 9)
    assert_same_rows(refresh.read_summary(warehouse), [*EXPECTED_SUMMARY, new_coin_row])
