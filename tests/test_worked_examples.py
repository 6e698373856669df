"""Tests for analytics and audits against hand-calculated results, covering ties, gaps and boundaries."""

from datetime import date

import pytest

from snapmart.analytics import index, prices, ranks, smoothing
from snapmart.models.star import dim_date, fct_prices
from snapmart.quality import identity, loads, quotes
from snapmart.reports import queries as reports
from tests.compare import assert_same_rows, collect_column
from tests.hostile_data import write_tables
from tests.market import MAR_01, MAR_02, MAR_03, MARKET_SNAPSHOTS, at, create_df, quote


def march_date(day: int) -> date:
    return date(2024, 3, day)


def daily(coin: str, measure: str, values: list, **quote_kwargs) -> list[tuple]:
    """Build one noon snapshot per day, starting on 1 March. An ellipsis in `values` skips that day."""
    return [
        quote(coin, f"03-{day:02d} 12:00", **{measure: value}, **quote_kwargs)
        for day, value in enumerate(values, start=1)
        if value is not ...
    ]


@pytest.fixture
def fact_of(spark):
    return lambda rows: fct_prices(create_df(spark, rows))


@pytest.fixture
def with_calendar(spark, fact_of):
    return lambda rows: (fact_of(rows), dim_date(create_df(spark, rows)))


def test_rank_overtakes_require_unequal_ranks_on_consecutive_days(fact_of):
    ranks_by_coin = {
        "rocket": [500, 2],
        "leader": [1, 3],
        "tied": [1, 2],
        "edge": [99, 100],
        "out": [98, 101],
        "back": [3, ..., 1],
    }
    rows = [
        row
        for coin, values in ranks_by_coin.items()
        for row in daily(coin, "rank", values)
    ]
    assert_same_rows(
        ranks.rank_overtakes(fact_of(rows)),
        [(MAR_02, "rocket", "leader", 2, 3), (MAR_02, "rocket", "edge", 2, 100)],
    )


def test_rank_bands_use_the_last_rank_of_each_month(with_calendar):
    rows = [
        quote("a", "02-01", rank=5000),
        quote("a", "02-29", rank=10),
        quote("a", "03-01", rank=11),
        quote("b", "02-10", rank=1),
        quote("c", "02-10", rank=1000),
        quote("c", "03-10", rank=1001),
        quote("d", "03-10", rank=None),
    ]
    assert_same_rows(
        ranks.rank_band_transitions(*with_calendar(rows)),
        [
            (MAR_01, "top_10", "top_100", 1, 0.5),
            (MAR_01, "top_10", "absent", 1, 0.5),
            (MAR_01, "top_1000", "tail", 1, 1.0),
            (MAR_01, "absent", "unranked", 1, 1.0),
        ],
    )


def test_max_drawdown_uses_the_earliest_peak_and_trough(fact_of):
    rows = daily("twice", "price", [10, 10, 6, ..., 0, 10, 6])
    rows += daily("sunk", "price", [4, 8, 2, 7.99]) + daily(
        "rising", "price", [1, 1, 2]
    )
    assert_same_rows(
        prices.max_drawdown(fact_of(rows)),
        [
            ("twice", 0.4, MAR_01, MAR_03, march_date(6)),
            ("sunk", 0.75, MAR_02, MAR_03, None),
            ("rising", 0.0, None, None, None),
        ],
    )


def test_index_skips_gaps_and_excludes_price_ratios_above_three(with_calendar):
    rows = daily("large", "price", [10, 11, ..., 5.5], cap=300)
    rows += daily("tripled", "price", [1, 3], cap=100) + daily(
        "wild", "price", [1, 3.01], cap=900
    )
    assert_same_rows(
        index.cap_weighted_index(*with_calendar(rows)),
        [
            (MAR_01, 0, None, 100.0),
            (MAR_02, 2, 0.575, 157.5),
            (march_date(4), 1, -0.5, 78.75),
        ],
    )


def test_weight_cap_is_reapplied_after_redistribution(fact_of):
    rows = daily("giant", "cap", [75, 3]) + daily("second", "cap", [5, 1])
    rows += [quote(f"small-{i}", "03-01", cap=1) for i in range(20)]
    assert_same_rows(
        index.capped_index_weights(fact_of(rows)),
        [
            (MAR_01, "giant", 0.75, 0.1),
            (MAR_01, "second", 0.05, 0.1),
            *((MAR_01, f"small-{i}", 0.01, 0.04) for i in range(20)),
            (MAR_02, "giant", 0.75, 0.5),
            (MAR_02, "second", 0.25, 0.5),
        ],
    )


def test_beta_is_the_regression_slope_against_index_returns(with_calendar):
    # Market returns are 50%, -25% and 0%. The "geared" coin returns twice that, plus 25 percentage points.
    rows = daily("market", "price", [16, 24, 18, 18], cap=100)
    rows += daily("geared", "price", [64, 144, 108, 135], cap=None)
    rows += daily("pegged", "price", [1] * 4, cap=None) + daily(
        "new", "price", [1, 2, 3], cap=None
    )
    assert_same_rows(
        index.coin_beta(*with_calendar(rows), min_days=3),
        [
            ("market", 3, 1.0, 0.0, 1.0),
            ("geared", 3, 2.0, 0.25, 1.0),
            ("pegged", 3, 0.0, 0.0, None),
        ],
    )


def test_trend_indicators_skip_days_without_a_closing_price(fact_of):
    rows = daily("a", "price", [100, 100, 0, 451, 100])
    assert_same_rows(
        smoothing.compute_trend_indicators(fact_of(rows)),
        [
            ("a", MAR_01, 100.0, 100.0, None),
            ("a", MAR_02, 100.0, 100.0, None),
            ("a", march_date(4), 154.0, 126.0, 100.0),
            ("a", march_date(5), 154 - 108 / 13, 126 - 52 / 27, 100 * 13 / 27),
        ],
    )


def test_load_audit_distinguishes_replays_from_conflicts(spark):
    rows = [
        quote("a", "03-01 10:00"),
        quote("a", "03-01 10:00", loaded="03-01 11:00"),
        quote("a", "03-01 10:00", price=0, loaded="03-01 11:00:00.000001"),
        quote(None, "03-01 23:59:59.999999", rank=None),
        quote(None, "03-01 23:59:59.999999", price=None),
    ]
    assert_same_rows(
        loads.load_audit(create_df(spark, rows)), [(MAR_01, 5, 2, 1, 1, 1, 1, 2, 1, 2)]
    )


def test_open_coverage_gap_extends_to_the_latest_date(spark):
    rows = daily("paused", "price", [1, ..., ..., None, 1]) + daily(
        "gone", "price", [..., 1]
    )
    snapshots_df = create_df(spark, rows)
    assert_same_rows(
        loads.coverage_gaps(snapshots_df, dim_date(snapshots_df)),
        [
            ("paused", MAR_02, MAR_03, 2, False),
            ("gone", MAR_03, march_date(5), 3, True),
        ],
    )


def test_stale_price_period_requires_three_equal_closes_and_spans_gaps(fact_of):
    rows = daily("a", "price", [1, 1, 2, ..., 2, 0, 2, 1, 1, 1])
    assert_same_rows(
        quotes.stale_prices(fact_of(rows)),
        [
            ("a", MAR_03, march_date(7), 2.0, 3, False),
            ("a", march_date(8), march_date(10), 1.0, 3, True),
        ],
    )


def test_price_spike_differs_from_both_neighbours_by_more_than_3x(spark):
    rows = daily("a", "price", [1, 3, 1, 3.5, 1, 0.25, 1, 50])
    assert_same_rows(
        quotes.price_spikes(create_df(spark, rows * 2)),
        [
            ("a", at("03-04 12:00"), 3.5, 1.0, 1.0, "up"),
            ("a", at("03-06 12:00"), 0.25, 1.0, 1.0, "down"),
        ],
    )


def test_equal_market_caps_share_a_computed_rank(fact_of):
    coins = [("a", 9, 2), ("b", 9, 2), ("c", 5, 1), ("d", 1, None), ("e", 0, 2)]
    rows = [quote(coin, "03-01", cap=cap, rank=rank) for coin, cap, rank in coins]
    assert_same_rows(
        quotes.feed_rank_audit(fact_of(rows)),
        [
            ("a", MAR_01, 2, 1, 1, 2),
            ("b", MAR_01, 2, 1, 1, 2),
            ("c", MAR_01, 1, 3, -2, 1),
            ("d", MAR_01, None, 4, None, None),
        ],
    )


def test_base_quote_match_has_one_hour_tolerance_and_prefers_earlier_on_ties(spark):
    rows = [
        quote("a", "03-01 11:00", price=4),
        quote("a", "03-01 11:00", price=8),
        quote("a", "03-01 13:00", price=5),
        quote("a", "03-02 12:00", price=10, change=27),
        quote("a", "03-03 12:00", price=5, change=-47.5),
        quote("a", "03-04 13:00:00.000001"),
    ]
    assert_same_rows(
        quotes.reported_change_audit(create_df(spark, rows * 2)),
        [
            ("a", MAR_02, at("03-01 11:00"), 27.0, 25.0, False),
            ("a", MAR_03, at("03-02 12:00"), -47.5, -50.0, True),
        ],
    )


def test_symbol_collision_resolves_to_largest_market_cap_then_lowest_id(spark):
    coins = [("sun-b", 7), ("SUN-c", 7), ("sun-a", float("nan")), ("moon", 9)]
    rows = [quote(coin, "03-01", cap=cap) for coin, cap in coins]
    assert_same_rows(
        identity.symbol_collisions(create_df(spark, rows)), [("sun", 3, "SUN-c", 7.0)]
    )


@pytest.mark.parametrize(
    ("board", "order"),
    [
        (reports.rank_board, ["beta", "alpha", "gamma"]),
        (reports.market_cap_comparison, ["beta", "alpha", "gamma"]),
        (reports.gainers_losers, ["beta", "gamma", "alpha"]),
    ],
)
def test_leaderboard_can_be_filtered_by_day(spark, tmp_path, board, order):
    report_df = board(
        spark, write_tables(tmp_path, coin_snapshots=MARKET_SNAPSHOTS), day=MAR_01
    )
    assert collect_column(report_df, "coin_id", "position") == order
