"""Analytics queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from snapmart.analytics import (
    candles,
    index,
    market,
    prices,
    ranks,
    sketches,
    smoothing,
)
from snapmart.models.queries import calendar, daily_fact, rank_history
from snapmart.models.star import dim_coin_latest
from snapmart.sources.inputs import read_snapshots
from snapmart.sources.warehouse import Warehouse


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open, high, low and close prices per coin by day, week and month."""
    return candles.price_candles(read_snapshots(spark, data_dir))


def price_trend_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each coin's prices to the daily first, last, lowest and highest points."""
    return candles.downsample_prices(read_snapshots(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily close-to-close returns."""
    return prices.daily_returns(daily_fact(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, trading range and volatility at every close."""
    return prices.rolling_price_stats(daily_fact(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's maximum drawdown and recovery date."""
    return prices.max_drawdown(daily_fact(spark, data_dir))


def period_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's percent price change over the last 7, 30 and 90 days."""
    return prices.period_performance(
        daily_fact(spark, data_dir), calendar(spark, data_dir)
    )


def daily_prices_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily price series for each coin."""
    return prices.forward_fill_daily_prices(daily_fact(spark, data_dir))


def price_trend_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the relative strength index at every close."""
    return smoothing.compute_trend_indicators(daily_fact(spark, data_dir))


def rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rank change with the previous rank and how long it was held."""
    return ranks.rank_moves(rank_history(spark, data_dir))


def rank_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's best and worst rank and its days in each top tier."""
    return ranks.rank_tenure(daily_fact(spark, data_dir))


def top_tier_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which coins entered or left the top 10 and the top 100."""
    return ranks.top_tier_crossings(daily_fact(spark, data_dir))


def rank_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of top-100 coins that swapped rank order between consecutive days."""
    return ranks.rank_overtakes(daily_fact(spark, data_dir))


def rank_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month transitions between rank bands."""
    return ranks.rank_band_transitions(
        daily_fact(spark, data_dir), calendar(spark, data_dir)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of advancing and declining coins and the median price change."""
    return market.market_breadth(daily_fact(spark, data_dir), calendar(spark, data_dir))


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market concentration metrics."""
    return market.market_dominance(daily_fact(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and market cap by coin and month, by month, by year and overall."""
    dim_coin = dim_coin_latest(read_snapshots(spark, data_dir))
    return market.calendar_rollup(daily_fact(spark, data_dir), dim_coin)


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked, cap-weighted index of the 100 largest coins."""
    return index.cap_weighted_index(
        daily_fact(spark, data_dir), calendar(spark, data_dir)
    )


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily index weights for the 100 largest coins, capped at 10%."""
    return index.capped_index_weights(daily_fact(spark, data_dir))


def coin_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta against the market index."""
    return index.coin_beta(daily_fact(spark, data_dir), calendar(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise daily return correlations for the 100 largest coins."""
    return index.return_correlations(read_snapshots(spark, data_dir))


def approx_active_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct coins quoted over trailing 1, 7 and 30 days from stored daily sketches."""
    daily_sketches = sketches.store_coin_sketches(
        Warehouse.scratch(spark), read_snapshots(spark, data_dir)
    )
    return sketches.estimate_active_coins(daily_sketches)


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of 24-hour price changes."""
    return sketches.change_quantiles(read_snapshots(spark, data_dir))
