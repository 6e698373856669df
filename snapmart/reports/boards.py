"""Leaderboards and chart series.

The three leaderboards take rows from :func:`~snapmart.reports.days.at_grain` for all days, or from
:func:`~snapmart.reports.days.snapshot_on` for a single day. Missing values sort last, ties are
broken by coin id, and no row limit is applied. Row numbers are assigned in parallel, regardless
of the size of a day or series.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from snapmart.functions.dates import with_snapshot_date
from snapmart.functions.numbers import desc_nans_last
from snapmart.operators.ordered import (
    COPY_NUMBER_COLUMN,
    with_skew_aware_row_number,
    with_copy_number,
    with_row_number,
)
from snapmart.operators.ranking import get_page
from snapmart.schemas import MEASURE_COLUMNS, RAW_COLUMNS, SNAPSHOT_TIEBREAK
from snapmart.sources.feed import PAGE_SIZE

COMPARISON_COLUMNS = ("coin_id", "coin_name", "market_cap")
MOVER_COLUMNS = (
    "coin_id",
    "coin_name",
    "symbol",
    "price_usd",
    "price_change_24h",
    "market_cap_rank",
)


def rank_sort_order() -> Column:
    """Return the sort expression for the rank leaderboard."""
    return asc_nulls_last("market_cap_rank")


def _build_leaderboard(
    df: DataFrame, sort_key: Column, columns: tuple[str, ...]
) -> DataFrame:
    projected = df.select(*dict.fromkeys(("snapshot_date", *columns, "fetched_at")))
    ranked = with_row_number(
        projected, ["snapshot_date"], [sort_key, "coin_id", "fetched_at"]
    )
    return ranked.select("snapshot_date", "position", *columns)


def rank_board(df: DataFrame) -> DataFrame:
    """Number each day's coins by the feed's rank, which may have duplicates or gaps."""
    return _build_leaderboard(df, rank_sort_order(), RAW_COLUMNS)


def market_cap_comparison(df: DataFrame) -> DataFrame:
    """Rank each day's coins by market cap, largest first."""
    return _build_leaderboard(df, desc_nans_last("market_cap"), COMPARISON_COLUMNS)


def gainers_losers(df: DataFrame) -> DataFrame:
    """Rank each day's coins from the biggest 24-hour gain to the biggest loss."""
    return _build_leaderboard(df, desc_nans_last("price_change_24h"), MOVER_COLUMNS)


def top_by_market_cap(
    day_df: DataFrame, per_page: int = PAGE_SIZE, page: int = 1
) -> DataFrame:
    """Return one page of a single day's coins, ranked by descending market cap."""
    quotes = day_df.select(
        "coin_id", col("snapshot_date").alias("full_date"), *MEASURE_COLUMNS
    )
    page_df = get_page(
        quotes, [desc_nans_last("market_cap"), "coin_id"], per_page, page
    )
    return page_df.select("position", *quotes.columns)


def history_scan(snapshots: DataFrame) -> DataFrame:
    """Return every snapshot with its date and a global row number in time order."""
    df = with_copy_number(snapshots.select(*RAW_COLUMNS))
    numbered = with_row_number(
        df, [], ["fetched_at", "coin_id", *SNAPSHOT_TIEBREAK, COPY_NUMBER_COLUMN]
    )
    return with_snapshot_date(numbered.select("position", *RAW_COLUMNS))


def price_trend(snapshots: DataFrame) -> DataFrame:
    """Return the full price time series for each coin name. A rename starts a new series."""
    points = with_copy_number(snapshots.select("coin_name", "fetched_at", "price_usd"))
    numbered = with_skew_aware_row_number(
        points, ["coin_name"], ["fetched_at", "price_usd", COPY_NUMBER_COLUMN]
    )
    return numbered.select("coin_name", "position", "fetched_at", "price_usd")
