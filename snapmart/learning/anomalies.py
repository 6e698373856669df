"""Anomaly scoring for snapshots with inconsistent metrics.

Each snapshot yields four log-scale signals that are normally stable for a coin:

- ``price``: price divided by the coin's median price over the surrounding days
- ``supply``: market cap divided by price, i.e. the circulating supply
- ``turnover``: volume divided by market cap
- ``change``: the previous day's price implied by the reported change, divided by that day's level

A coin's baseline is the median and spread of each signal. Both are estimated from quartiles,
which makes them robust to the outliers being detected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    size,
    sort_array,
    when,
)

from snapmart.analytics.prices import coin_days, adjacent_day_value
from snapmart.functions.dates import utc_day
from snapmart.functions.numbers import is_positive, safe_log
from snapmart.models.star import drop_null_coin_ids
from snapmart.operators.joins import lookup_join, salted_lookup_join
from snapmart.session import materialize

METRIC_COLUMNS = ("price_usd", "market_cap", "volume_24h", "price_change_24h")
# Lower bound on each signal's spread, so rounding noise in a low-variance coin is not flagged.
MIN_SPREAD = {"price": 0.03, "supply": 0.01, "turnover": 0.2, "change": 0.03}
# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
# Score assigned to invalid values, such as a price of 0.
INVALID_VALUE_SCORE = 100.0
ANOMALY_THRESHOLD = 8.0


def _growth_factor() -> Column:
    return 1 + col("price_change_24h") / 100


def extract_signals(snapshots: DataFrame) -> DataFrame:
    """Compute signals for each distinct snapshot with a coin id. Invalid metrics yield nulls."""
    quotes = drop_null_coin_ids(snapshots).select(
        "coin_id", "fetched_at", *METRIC_COLUMNS
    )
    dated_quotes = quotes.withColumn("full_date", utc_day("fetched_at"))
    log_price = safe_log("price_usd")
    log_cap = safe_log("market_cap")
    # Use the median: the more often a coin is polled, the more of its days contain a bad quote.
    median = percentile_approx(log_price, 0.5, 1000)
    daily_medians = dated_quotes.groupBy("coin_id", "full_date").agg(
        median.alias("mid")
    )
    window_medians = sort_array(
        collect_list("mid").over(coin_days().rangeBetween(-2, 2))
    )
    levels = (
        daily_medians.withColumn("around", window_medians)
        .withColumn("level", get("around", (size("around") / 2).cast("int")))
        .select(
            "coin_id",
            "full_date",
            "level",
            adjacent_day_value("level", -1).alias("level_before"),
        )
    )
    return lookup_join(
        dated_quotes.distinct(), levels, ["coin_id", "full_date"]
    ).select(
        *quotes.columns,
        (log_cap - log_price).alias("supply"),
        (safe_log("volume_24h") - log_cap).alias("turnover"),
        (log_price - col("level")).alias("price"),
        (log_price - safe_log(_growth_factor()) - col("level_before")).alias("change"),
    )


def compute_signal_baselines(signals: DataFrame) -> DataFrame:
    """Compute each signal's quartiles per coin. Sketches are mergeable, so hot keys are cheap."""
    quartiles = {
        name: percentile_approx(name, [0.25, 0.5, 0.75], 1000) for name in MIN_SPREAD
    }
    agg_exprs = (
        estimate.alias(f"usual_{name}") for name, estimate in quartiles.items()
    )
    return signals.groupBy("coin_id").agg(*agg_exprs)


def score_signals(
    signals: DataFrame, baselines: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each snapshot by the largest absolute robust z-score among its signals.

    A score of at least ``threshold`` is an anomaly. ``reason`` is the first signal to reach it,
    since later signals depend on earlier ones: a wrong price also makes the supply look wrong.
    """

    def abs_z_score(name: str) -> Column:
        q1, median, q3 = (col(f"usual_{name}")[index] for index in range(3))
        spread = greatest((q3 - q1) / IQR_PER_STDDEV, lit(MIN_SPREAD[name]))
        return F.abs(col(name) - median) / spread

    is_valid = least(
        *map(is_positive, ["price_usd", "market_cap", "volume_24h", _growth_factor()])
    )
    signal_scores = {
        "impossible_value": when(~is_valid, INVALID_VALUE_SCORE).otherwise(0.0)
    }
    signal_scores |= {name: abs_z_score(name) for name in MIN_SPREAD}
    scored = salted_lookup_join(signals, baselines, ["coin_id"]).withColumns(
        signal_scores
    )
    score = greatest(*signal_scores)
    return scored.select(
        "coin_id",
        "fetched_at",
        *METRIC_COLUMNS,
        score.alias("anomaly_score"),
        (score >= threshold).alias("is_anomaly"),
        coalesce(*(when(col(name) >= threshold, name) for name in signal_scores)).alias(
            "reason"
        ),
    )


def snapshot_anomaly_scores(snapshots: DataFrame) -> DataFrame:
    """Compute each coin's baseline from its snapshots and score every snapshot against it."""
    signals = materialize(extract_signals(snapshots))
    return score_signals(signals, compute_signal_baselines(signals))
