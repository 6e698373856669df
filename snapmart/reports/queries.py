"""Entry points for computing dashboard reports from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapmart.functions import numbers
from snapmart.models.queries import calendar, daily_fact, rank_history
from snapmart.reports import boards, days, requests
from snapmart.reports.dashboard import Dashboard
from snapmart.sources.feed import PAGE_SIZE
from snapmart.sources.inputs import read_input, read_snapshots


def dashboard_report(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return one day's raw snapshots with rank, cap and change positions and the daily total."""
    return Dashboard(read_snapshots(spark, data_dir), day, grain="raw").report


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available report dates, newest first."""
    return days.available_dates(read_snapshots(spark, data_dir))


def snapshot_on(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return each coin's last snapshot for one day (default: latest)."""
    return days.snapshot_on(read_snapshots(spark, data_dir), day)


def total_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's total market cap, its USD label and the total over raw snapshots."""
    return days.daily_and_raw_totals(read_snapshots(spark, data_dir))


def format_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each coin's daily market cap as a USD string for chart labels."""
    label = numbers.format_usd(numbers.finite_or_null("market_cap")).alias(
        "market_cap_label"
    )
    return daily_fact(spark, data_dir).select(
        "coin_id", "full_date", "market_cap", label
    )


def top_by_market_cap(
    spark: SparkSession, data_dir: str, per_page: int = PAGE_SIZE, page: int = 1
) -> DataFrame:
    """Return one page of the latest day's coins, ranked by descending market cap."""
    return boards.top_by_market_cap(snapshot_on(spark, data_dir), per_page, page)


def _read_leaderboard_rows(
    spark: SparkSession, data_dir: str, day: date | None
) -> DataFrame:
    snapshots = read_snapshots(spark, data_dir)
    return days.snapshot_on(snapshots, day) if day else days.at_grain(snapshots)


def rank_board(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Number coins by the feed's rank, for ``day`` or for every day if omitted."""
    return boards.rank_board(_read_leaderboard_rows(spark, data_dir, day))


def market_cap_comparison(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Rank coins by descending market cap, for ``day`` or for every day if omitted."""
    return boards.market_cap_comparison(_read_leaderboard_rows(spark, data_dir, day))


def gainers_losers(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Rank coins from biggest gain to biggest loss, for ``day`` or for every day if omitted."""
    return boards.gainers_losers(_read_leaderboard_rows(spark, data_dir, day))


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw history, numbered in time order."""
    return boards.history_scan(read_snapshots(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full price time series for each coin name."""
    return boards.price_trend(read_snapshots(spark, data_dir))


def rank_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dashboard request, look up the coin's rank as of the selected date."""
    request_log = read_input(spark, data_dir, "report_requests")
    return requests.rank_as_of(
        request_log, rank_history(spark, data_dir), calendar(spark, data_dir)
    )


def quote_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dashboard request, look up the latest quote available at request time."""
    request_log = read_input(spark, data_dir, "report_requests")
    return requests.quote_as_of(request_log, read_snapshots(spark, data_dir))


def request_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total market cap, top gainer and top loser for each request's watchlist and date."""
    return requests.request_scorecards(
        read_input(spark, data_dir, "report_requests"),
        read_input(spark, data_dir, "watchlists"),
        daily_fact(spark, data_dir),
        calendar(spark, data_dir),
    )
