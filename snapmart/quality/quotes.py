"""Anomaly detection and consistency checks for feed quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    try_subtract,
    when,
)

from snapmart.analytics.candles import filter_valid_quotes
from snapmart.analytics.index import BAD_QUOTE_FACTOR
from snapmart.analytics.market import filter_valid_market_caps
from snapmart.analytics.prices import closes, coin_days
from snapmart.functions.dates import DAY, HOUR, shift_timestamp, utc_day
from snapmart.functions.numbers import is_finite
from snapmart.models.star import daily_snapshots
from snapmart.operators.asof import nearest_in_time
from snapmart.operators.joins import broadcast_if_small, lookup_join, salted_lookup_join
from snapmart.operators.ordered import with_lag_and_lead, with_row_number
from snapmart.session import materialize


def stale_prices(fact: DataFrame, min_closes: int = 3) -> DataFrame:
    """Find streaks of identical closing prices per coin. Missing days do not end a streak."""
    close = col("close_price")
    flagged = closes(fact).withColumns(
        {
            "moved": close != lag(close).over(coin_days()),
            "is_last": lead(close).over(coin_days()).isNull(),
        }
    )
    streaks = flagged.withColumn("stretch", count_if("moved").over(coin_days()))
    return (
        streaks.groupBy("coin_id", "stretch")
        .agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            F.max(close).alias("close_price"),
            count("*").alias("close_count"),
            bool_or("is_last").alias("is_ongoing"),
        )
        .filter(col("close_count") >= min_closes)
        .drop("stretch")
    )


def _find_spike_candidate_days(quotes: DataFrame, factor: float) -> DataFrame:
    """Find days on which a coin's price range is wide enough for a spike, plus adjacent days.

    The quotes before and after a spike fall on the same day or the coin's adjacent reported days.
    """
    daily_ranges = quotes.groupBy("coin_id", "full_date").agg(
        F.min("price_usd").alias("low"), F.max("price_usd").alias("high")
    )
    window = coin_days().rowsBetween(-1, 1)
    is_wide = F.max("high").over(window) > factor * F.min("low").over(window)
    flagged = daily_ranges.withColumn("suspect", is_wide).withColumn(
        "needed", F.max("suspect").over(window)
    )
    return flagged.filter("needed").select("coin_id", "full_date", "suspect")


def price_spikes(snapshots: DataFrame, factor: float = BAD_QUOTE_FACTOR) -> DataFrame:
    """Find prices more than ``factor`` times higher, or lower, than both adjacent prices.

    Prefiltering on daily price ranges removes nearly all quotes, so only the rest are sorted.
    """
    price = col("price_usd")
    adjacent_cols = ("previous_price", "next_price")
    quotes = filter_valid_quotes(snapshots).withColumn(
        "full_date", utc_day("fetched_at")
    )
    days = broadcast_if_small(_find_spike_candidate_days(quotes, factor))
    prefiltered = lookup_join(quotes, days, ["coin_id", "full_date"], "inner").drop(
        "full_date"
    )
    with_adjacent = with_lag_and_lead(
        prefiltered.distinct(),
        ["coin_id"],
        ["fetched_at", "price_usd"],
        "price_usd",
        *adjacent_cols
    )
    is_up = price > factor * greatest(*adjacent_cols)
    is_down = least(*adjacent_cols) > factor * price
    candidates = (
        with_adjacent.filter("suspect")
        .drop("suspect")
        .dropna(subset=list(adjacent_cols))
    )
    return candidates.filter(is_up | is_down).withColumn(
        "direction", when(is_up, "up").otherwise("down")
    )


def feed_rank_audit(fact: DataFrame) -> DataFrame:
    """Compare the feed's rank with the rank computed from daily market caps. Ties share a rank."""
    rank = col("market_cap_rank")
    caps = filter_valid_market_caps(fact).select(
        "coin_id", "full_date", rank, "market_cap"
    )
    numbered = with_row_number(caps, ["full_date"], [desc("market_cap"), "coin_id"])
    cap_key = ["full_date", "market_cap"]
    rank_key = ["full_date", "market_cap_rank"]
    coin_count = count("*").alias("coins")
    # Join back only values shared by multiple coins; unique values need no lookup.
    ties = numbered.groupBy(*cap_key).agg(
        F.min("position").alias("tied_at"), coin_count
    )
    duplicate_ranks = numbered.groupBy(*rank_key).agg(coin_count).filter("coins > 1")
    ranked = materialize(
        salted_lookup_join(numbered, ties.filter("coins > 1").drop("coins"), cap_key)
    )
    computed_rank = coalesce("tied_at", "position")
    return salted_lookup_join(ranked, duplicate_ranks, rank_key).select(
        "coin_id",
        "full_date",
        rank,
        computed_rank.alias("computed_rank"),
        try_subtract(rank, computed_rank).alias("rank_gap"),
        when(rank.isNotNull(), coalesce("coins", lit(1))).alias("coins_at_rank"),
    )


def reported_change_audit(
    snapshots: DataFrame, tolerance_points: float = 2.0
) -> DataFrame:
    """Compare each day's reported 24-hour change with the change computed from stored prices.

    The baseline is the quote nearest to 24 hours earlier, within a one-hour tolerance.
    """
    daily_closes = closes(daily_snapshots(snapshots)).filter(
        is_finite("price_change_24h")
    )
    probes = daily_closes.select(
        "coin_id",
        "full_date",
        "close_price",
        col("price_change_24h").alias("reported_change"),
        shift_timestamp("fetched_at", -DAY).alias("day_before"),
    )
    quotes = filter_valid_quotes(snapshots)
    tiebreak = [-col("price_usd")]
    matched = nearest_in_time(
        probes, quotes, ["coin_id"], "day_before", "fetched_at", HOUR, tiebreak
    )
    implied = (col("close_price") / col("price_usd") - 1) * 100
    return matched.select(
        "coin_id",
        "full_date",
        col("fetched_at").alias("base_fetched_at"),
        "reported_change",
        implied.alias("implied_change"),
        (F.abs(col("reported_change") - implied) > tolerance_points).alias("disagrees"),
    )
