"""Test withdrawing bad quotes from persisted models. The bad prices are synthetic."""

from snapmart.ingest.raw import append_snapshots, get_active_snapshots
from snapmart.plans.reconcile import stale_models
from snapmart.plans.refresh import read_summary, refresh_all
from snapmart.plans.repair import find_bad_quotes, read_repairs, withdraw_quotes
from snapmart.tables import (
    DIM_COIN,
    DIM_COIN_HISTORY,
    DIM_DATE,
    FACT_REPAIRS,
    FCT_PRICES,
    RAW,
    WITHDRAWN_QUOTES,
)
from tests.compare import assert_same_rows
from tests.faults import stopping_after_write_to
from tests.market import (
    FEB_28,
    FEB_29,
    MAR_02,
    MARKET_SNAPSHOTS,
    EXPECTED_SUMMARY,
    create_df,
    quote,
)

PRICE_SPIKE_QUOTE = quote("alpha", "02-29 18:00", 1200, rank=4)
ONLY_QUOTE_FOR_DAY = quote("beta", "03-02 12:00", 0, rank=8)
ONLY_QUOTE_FOR_COIN = quote("ghost", "03-04 12:00", float("nan"))
LATEST_RENAMED_QUOTE = quote("kappa", "03-03 18:00", -3, name="Broken")


def get_table_files(warehouse, *tables) -> set[str]:
    return {path for table in tables for path in warehouse.read(table).inputFiles()}


def test_repair_report_lists_updated_and_deleted_fact_rows(spark, warehouse):
    superseded_quote = quote("alpha", "02-28 09:00", 0)
    snapshots = create_df(
        spark,
        [*MARKET_SNAPSHOTS, PRICE_SPIKE_QUOTE, ONLY_QUOTE_FOR_DAY, superseded_quote],
    )
    refresh_all(warehouse, snapshots)
    assert_same_rows(
        withdraw_quotes(warehouse, snapshots, find_bad_quotes(snapshots)),
        [
            ("alpha", FEB_29, "updated", 1200.0, 120.0, 1200.0, 1, 1.0, 2.0),
            ("beta", MAR_02, "deleted", 0.0, None, None, None, None, None),
        ],
    )


def test_resumed_repair_matches_full_rebuild_and_is_idempotent(spark, warehouse):
    bad_rows = [
        PRICE_SPIKE_QUOTE,
        PRICE_SPIKE_QUOTE,
        ONLY_QUOTE_FOR_DAY,
        ONLY_QUOTE_FOR_COIN,
        LATEST_RENAMED_QUOTE,
    ]
    append_snapshots(warehouse, create_df(spark, MARKET_SNAPSHOTS + bad_rows))
    refresh_all(warehouse)
    clean_partition_files = {
        path for path in get_table_files(warehouse, FCT_PRICES) if str(FEB_28) in path
    }
    unaffected_files = clean_partition_files | get_table_files(warehouse, RAW)
    raw = warehouse.read(RAW)
    bad_quotes = find_bad_quotes(raw)

    for table in (FACT_REPAIRS, FCT_PRICES):
        with stopping_after_write_to(table):
            withdraw_quotes(warehouse, raw, bad_quotes)
    withdraw_quotes(warehouse, raw, bad_quotes)

    assert_same_rows(
        read_repairs(warehouse).select("coin_id", "repair_action"),
        [
            ("alpha", "updated"),
            ("beta", "deleted"),
            ("ghost", "deleted"),
            ("kappa", "updated"),
        ],
    )
    assert_same_rows(stale_models(warehouse, create_df(spark, MARKET_SNAPSHOTS)), [])
    assert_same_rows(read_summary(warehouse), EXPECTED_SUMMARY)
    assert get_active_snapshots(warehouse).count() == len(MARKET_SNAPSHOTS)
    invalid_price_rows = [
        (coin, "unusable_price", 1) for coin in ("beta", "ghost", "kappa")
    ]
    assert_same_rows(
        warehouse.read(WITHDRAWN_QUOTES).select("coin_id", "reason", "copies"),
        [("alpha", "spike", 2), *invalid_price_rows],
    )
    models = (FCT_PRICES, DIM_COIN, DIM_DATE, DIM_COIN_HISTORY)
    tables = (RAW, WITHDRAWN_QUOTES, FACT_REPAIRS, *models)
    files_after_repair = get_table_files(warehouse, *tables)
    assert clean_partition_files and unaffected_files <= files_after_repair
    assert withdraw_quotes(warehouse, raw, bad_quotes).isEmpty()
    assert get_table_files(warehouse, *tables) == files_after_repair
