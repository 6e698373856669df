"""Test point-in-time editions of the summary against hand-computed results."""

from datetime import date

from snapmart.plans.archive import backfill_summaries, read_editions
from snapmart.tables import SUMMARY_ARCHIVE
from tests.compare import assert_same_rows, final_plan
from tests.faults import stopping_after_write_to
from tests.market import (
    MAR_01,
    MAR_02,
    MAR_03,
    MARKET_SNAPSHOTS,
    EXPECTED_SUMMARY,
    create_df,
    quote,
)


def test_late_arriving_row_affects_editions_only_from_its_load_date(spark, warehouse):
    rows = [
        quote("alpha", "03-01 12:00", rank=5),
        quote("alpha", "03-03 12:00", rank=5),
        # The first late row splits the version, the second merges it back; the replay is a no-op.
        quote("alpha", "03-02 12:00", rank=7, loaded="03-04 00:00"),
        quote("alpha", "03-02 13:00", rank=5, loaded="03-05 23:59:59.999999"),
        quote("alpha", "03-02 12:00", rank=7, loaded="03-06 12:00"),
        # A later snapshot for the reported date, then a newer date with only a null coin_id.
        quote("alpha", "03-03 13:00", rank=2, loaded="03-07 12:00"),
        quote(None, "03-08 12:00"),
    ]
    backfill_summaries(warehouse, create_df(spark, rows))
    columns = (
        "as_of_date",
        "full_date",
        "market_cap_rank",
        "rank_changed_on",
        "previous_rank",
    )
    assert_same_rows(
        read_editions(warehouse).select(*columns),
        [
            (MAR_01, MAR_01, 5, MAR_01, None),
            (MAR_03, MAR_03, 5, MAR_01, None),
            (date(2024, 3, 4), MAR_03, 5, MAR_03, 7),
            (date(2024, 3, 5), MAR_03, 5, MAR_01, None),
            (date(2024, 3, 6), MAR_03, 5, MAR_01, None),
            (date(2024, 3, 7), MAR_03, 2, MAR_03, 5),
        ],
    )


def test_latest_edition_matches_summary_and_uses_partition_pruning(spark, warehouse):
    with stopping_after_write_to(SUMMARY_ARCHIVE):
        backfill_summaries(warehouse, create_df(spark, MARKET_SNAPSHOTS))
    backfill_summaries(warehouse, create_df(spark, MARKET_SNAPSHOTS))
    latest_df = read_editions(warehouse, MAR_03)
    assert_same_rows(latest_df.drop("as_of_date"), EXPECTED_SUMMARY)
    assert "PartitionFilters: [isnotnull(as_of_date" in final_plan(latest_df)
    assert read_editions(warehouse, MAR_02).isEmpty()
