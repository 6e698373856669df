"""A cap-weighted index of the largest coins, per-coin beta and pairwise return correlations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    product,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from snapmart.analytics.market import filter_valid_market_caps
from snapmart.analytics.prices import closes, coin_days, daily_returns
from snapmart.functions.numbers import correlation, has_multiple_values
from snapmart.models.star import fct_prices, drop_null_coin_ids
from snapmart.operators.ranking import top_n_per_group
from snapmart.reports.boards import top_by_market_cap
from snapmart.reports.days import snapshot_on
from snapmart.session import materialize

INDEX_SIZE = 100
# A rise or fall by more than this factor between consecutive closes indicates a bad quote.
BAD_QUOTE_FACTOR = 3
MIN_COMMON_DAYS = 30


def _top_by_market_cap(df: DataFrame, size: int) -> DataFrame:
    return top_n_per_group(
        filter_valid_market_caps(df),
        ["full_date"],
        [desc("market_cap"), "coin_id"],
        size,
    )


def cap_weighted_index(
    fact: DataFrame, calendar: DataFrame, size: int = INDEX_SIZE
) -> DataFrame:
    """Compute a chain-linked index (base 100) of the largest coins on the previous snapshot date.

    Each return uses the same constituents on both dates and excludes bad quotes, so new listings,
    missed fetches and misplaced decimal points don't cause jumps in the index.
    """
    base_close = col("close_price")
    next_close = col("next_close")
    cap = col("market_cap")
    with_next_close = closes(fact).withColumns(
        {
            "next_close": lead(base_close).over(coin_days()),
            "next_date": lead("full_date").over(coin_days()),
        }
    )
    is_plausible = (next_close <= BAD_QUOTE_FACTOR * base_close) & (
        base_close <= BAD_QUOTE_FACTOR * next_close
    )
    returns = (
        _top_by_market_cap(with_next_close, size)
        .filter(is_plausible)
        .groupBy(
            col("full_date").alias("base_date"), col("next_date").alias("full_date")
        )
        .agg(
            count("*").alias("member_count"),
            (F.sum(cap * (next_close / base_close - 1)) / F.sum(cap)).alias(
                "index_return"
            ),
        )
    )
    date_window = Window.orderBy("full_date")
    date_pairs = calendar.withColumn("base_date", lag("full_date").over(date_window))
    growth = product(1 + coalesce("index_return", lit(0.0))).over(date_window)
    return date_pairs.join(returns, ["base_date", "full_date"], "left").select(
        "full_date",
        coalesce("member_count", lit(0)).alias("member_count"),
        "index_return",
        (100 * growth).alias("index_level"),
    )


def capped_index_weights(
    fact: DataFrame, size: int = INDEX_SIZE, max_weight: float = 0.1
) -> DataFrame:
    """Compute daily index weights for the largest coins, capped at ``max_weight``.

    Repeatedly redistributing excess weight leaves the k largest coins capped and the rest scaled
    by (1 - k * max_weight) / (their total market cap). The correct k maximizes this factor, so no
    iteration is needed. Uses equal weights if there are too few constituents to satisfy the cap.
    """
    cap = col("market_cap")
    day_window = Window.partitionBy("full_date")
    remaining_cap = F.sum(cap).over(day_window.orderBy(desc("position")))
    scale_factors = _top_by_market_cap(fact, size).withColumn(
        "factor", (1 - (col("position") - 1) * max_weight) / remaining_cap
    )
    member_count = count("*").over(day_window)
    scaled_weight = least(lit(max_weight), cap * F.max("factor").over(day_window))
    return scale_factors.select(
        "full_date",
        "coin_id",
        (cap / F.sum(cap).over(day_window)).alias("uncapped_weight"),
        when(member_count * max_weight <= 1, 1 / member_count)
        .otherwise(scaled_weight)
        .alias("capped_weight"),
    )


def coin_beta(
    fact: DataFrame, calendar: DataFrame, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Fit a least-squares regression of each coin's daily return on the index return."""
    prices = materialize(fact.select("coin_id", "full_date", "price_usd", "market_cap"))
    index_returns = cap_weighted_index(prices, calendar).select(
        "full_date", "index_return"
    )
    coin_return = col("daily_return")
    market_return = col("index_return")
    # Safe to broadcast: the index has only one row per day.
    joined = daily_returns(prices).join(broadcast(index_returns), "full_date")
    beta = when(
        has_multiple_values(market_return),
        try_divide(covar_pop(coin_return, market_return), var_pop(market_return)),
    )
    return (
        joined.filter(coin_return.isNotNull() & market_return.isNotNull())
        .groupBy("coin_id")
        .agg(
            count("*").alias("day_count"),
            beta.alias("beta"),
            (avg(coin_return) - beta * avg(market_return)).alias("alpha"),
            F.pow(correlation(coin_return, market_return), 2).alias("r_squared"),
        )
        .filter(col("day_count") >= min_days)
    )


def return_correlations(
    snapshots: DataFrame, size: int = INDEX_SIZE, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Compute pairwise daily return correlations for the latest day's ``size`` largest coins.

    ``size`` bounds both the broadcast and the correlation matrix; all other coins are filtered
    out at the scan.
    """
    top_coins = drop_null_coin_ids(
        top_by_market_cap(snapshot_on(snapshots), per_page=size)
    ).select("coin_id")
    fact = fct_prices(snapshots.join(broadcast(top_coins), "coin_id", "left_semi"))
    returns = daily_returns(fact).filter(isnotnull("daily_return"))
    sorted_returns = sort_array(collect_list(struct("coin_id", "daily_return")))
    returns_by_day = returns.groupBy("full_date").agg(sorted_returns.alias("coins"))
    exploded = returns_by_day.select("coins", posexplode("coins").alias("index", "a"))
    pairs = exploded.select(
        "a", explode(F.slice("coins", col("index") + 2, size)).alias("b")
    )
    return (
        pairs.groupBy(
            col("a.coin_id").alias("coin_a"), col("b.coin_id").alias("coin_b")
        )
        .agg(
            count("*").alias("day_count"),
            correlation("a.daily_return", "b.daily_return").alias("correlation"),
        )
        .filter(col("day_count") >= min_days)
    )
