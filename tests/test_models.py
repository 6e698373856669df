"""Test the models and reports against hand-calculated results for a sample market."""

import math

import pytest
from pyspark.sql.functions import col

from snapmart.functions.dates import with_snapshot_date
from snapmart.models.history import dim_coin_history
from snapmart.models.star import dim_coin, dim_date, fct_prices
from snapmart.models.summary import daily_summary, daily_summary_as_written
from snapmart.reports import boards, days
from snapmart.reports.dashboard import Dashboard
from snapmart.reports.requests import request_scorecards
from snapmart.sources.inputs import INPUT_SCHEMAS
from tests.compare import assert_same_rows, collect_column, collect_rows
from tests.market import (
    FEB_28,
    FEB_29,
    EXPECTED_HISTORY,
    MAR_01,
    MAR_02,
    MAR_03,
    MARKET_SNAPSHOTS,
    EXPECTED_SUMMARY,
    at,
    create_df,
    quote,
)


@pytest.fixture(scope="module", params=[1, 2], ids=["once", "replayed"])
def snapshots(request, scattered):
    return create_df(scattered, MARKET_SNAPSHOTS * request.param)


def test_star_schema_builds_dimensions_and_fact(snapshots):
    is_beta = col("coin_id") == "beta"
    assert collect_column(dim_coin(snapshots).filter(is_beta), "coin_name") == [
        "Beta",
        "Beta Two",
    ]
    assert collect_column(
        dim_coin(snapshots, latest_only=True).filter(is_beta), "coin_name"
    ) == ["Beta Two"]
    assert collect_column(dim_date(snapshots), "full_date") == [
        FEB_28,
        FEB_29,
        MAR_01,
        MAR_03,
    ]
    alpha_prices = fct_prices(snapshots).filter("coin_id = 'alpha'")
    assert collect_column(alpha_prices, "price_usd", "full_date") == [110, 120, 90, 130]


def test_rank_history_with_default_and_null_safe_comparison(snapshots):
    fact = fct_prices(snapshots)
    assert_same_rows(dim_coin_history(fact), EXPECTED_HISTORY)
    gamma_history = dim_coin_history(fact, null_safe=True).filter("coin_id = 'gamma'")
    assert collect_column(gamma_history, "valid_from") == [FEB_28, FEB_29, MAR_03]


def test_summary_reports_correct_previous_rank(snapshots):
    fact = fct_prices(snapshots)
    coins = dim_coin(snapshots, latest_only=True)
    assert_same_rows(
        daily_summary(fact, coins, dim_coin_history(fact)), EXPECTED_SUMMARY
    )


def test_summary_keeps_coin_without_history_and_drops_null_id(spark):
    snapshots = create_df(spark, [*MARKET_SNAPSHOTS, quote(None, "03-03 12:00")])
    fact = fct_prices(snapshots)
    history = dim_coin_history(fact).filter("coin_id IS DISTINCT FROM 'kappa'")
    expected = [
        (*row[:8], None, None) if row[0] == "kappa" else row for row in EXPECTED_SUMMARY
    ]
    assert_same_rows(
        daily_summary(fact, dim_coin(snapshots, latest_only=True), history), expected
    )


def test_summary_as_written_duplicates_renamed_coin(snapshots):
    fact = fct_prices(snapshots)
    summary = daily_summary_as_written(
        fact, dim_coin(snapshots), dim_coin_history(fact)
    )
    null_rank_rows = [
        (name, None) for name in ("Alpha", "Beta", "Gamma", "Kappa", "Omega")
    ]
    assert_same_rows(
        summary.select("coin_name", "previous_rank"), [*null_rank_rows, ("Beta Two", 2)]
    )


@pytest.mark.parametrize(
    ("grain", "total", "label", "by_size", "by_change"),
    [
        ("daily", 2292.5, "$2,292", "abgko", "gakbo"),
        ("raw", 3542.5, "$3,542", "aabgko", "gakabo"),
    ],
)
def test_dashboard_panels_at_daily_and_raw_grain(
    spark, grain, total, label, by_size, by_change
):
    dashboard = Dashboard(create_df(spark, MARKET_SNAPSHOTS), grain=grain)

    def get_initials(board) -> str:
        return "".join(coin[0] for coin in collect_column(board, "coin_id", "position"))

    assert collect_rows(dashboard.scorecard) == [(MAR_03, len(by_size), total, label)]
    assert (
        get_initials(dashboard.comparison)
        == get_initials(boards.rank_board(dashboard.rows))
        == by_size
    )
    assert (
        get_initials(dashboard.movers)
        == get_initials(boards.gainers_losers(dashboard.rows))
        == by_change
    )
    assert collect_column(dashboard.dates, "snapshot_date", "position") == [
        MAR_03,
        MAR_01,
        FEB_29,
        FEB_28,
    ]
    assert (
        dashboard.trend.count(),
        dashboard.trend.filter("position = 1").count(),
    ) == (18, 7)
    assert dashboard.prompt.first()["coin_count"] == len(by_size)


@pytest.mark.parametrize(
    "prepare", [lambda df: df, with_snapshot_date], ids=["plain", "dated"]
)
@pytest.mark.parametrize(
    ("day", "rows"), [(FEB_28, 6), (FEB_29, 3), (MAR_02, 0), (None, 6)]
)
def test_snapshot_on_filters_to_requested_date(scattered, prepare, day, rows):
    assert (
        days.snapshot_on(
            prepare(create_df(scattered, MARKET_SNAPSHOTS)), day, "raw"
        ).count()
        == rows
    )


def test_dashboard_panels_are_empty_for_empty_input(spark):
    dashboard = Dashboard(create_df(spark, []))
    assert all(getattr(dashboard, panel).isEmpty() for panel in Dashboard.PANELS)


def test_top_by_market_cap_returns_second_page(spark):
    page = boards.top_by_market_cap(
        days.snapshot_on(create_df(spark, MARKET_SNAPSHOTS)), per_page=3, page=2
    )
    assert_same_rows(page.select("position", "coin_id"), [(4, "kappa"), (5, "omega")])


def test_scorecard_total_is_zero_without_coins_and_nan_when_undefined(spark):
    rows = [
        quote("a", "03-01 12:00", cap=math.inf),
        quote("b", "03-01 12:00", cap=-math.inf),
    ]
    snapshots = create_df(spark, rows)
    request_rows = [
        (1, at("03-01 13:00"), 1, None, None),
        (2, at("03-01 13:00"), 1, None, MAR_02),
    ]
    scorecards = request_scorecards(
        create_df(spark, request_rows, INPUT_SCHEMAS["report_requests"]),
        create_df(spark, [(1, "a,b")], INPUT_SCHEMAS["watchlists"]),
        fct_prices(snapshots),
        dim_date(snapshots),
    )
    expected = [(1, MAR_01, 2, math.nan, "a", "a"), (2, MAR_02, 0, 0.0, None, None)]
    assert_same_rows(scorecards, expected)


def test_at_grain_rejects_unknown_grain(spark):
    with pytest.raises(ValueError):
        days.at_grain(create_df(spark, MARKET_SNAPSHOTS), "weekly")
