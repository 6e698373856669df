"""Daily closing prices and derived metrics.

A close is the price on a coin's fact row, if valid. A day whose last snapshot has no valid
price has no close; there is no fallback to earlier snapshots from that day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    log,
    log1p,
    min_by,
    sequence,
    stddev_samp,
    struct,
    unix_date,
    when,
)
from pyspark.sql.window import WindowSpec

from snapmart.functions.columns import ColumnOrName
from snapmart.functions.numbers import finite_or_null, is_positive
from snapmart.models.star import drop_null_coin_ids, latest_date_subquery


def coin_days() -> WindowSpec:
    """Return a per-coin window ordered by date. Range frames are measured in calendar days."""
    return Window.partitionBy("coin_id").orderBy(unix_date("full_date"))


def trailing_window(days: int) -> WindowSpec:
    """Return a per-coin window over the current day and the previous ``days - 1`` calendar days."""
    return coin_days().rangeBetween(1 - days, Window.currentRow)


def adjacent_day_value(column: ColumnOrName, offset: int) -> Column:
    """Return a coin's ``column`` on the next (1) or previous (-1) calendar day; null if missing."""
    is_adjacent = lead("full_date", offset).over(coin_days()) == date_add(
        "full_date", offset
    )
    return when(is_adjacent, lead(column, offset).over(coin_days()))


def closes(fact: DataFrame) -> DataFrame:
    """Return fact rows with a valid close, renaming ``price_usd`` to ``close_price``."""
    valid_prices = drop_null_coin_ids(fact).filter(is_positive("price_usd"))
    return valid_prices.withColumnRenamed("price_usd", "close_price")


def with_returns(fact: DataFrame) -> DataFrame:
    """Return :func:`closes` with ``previous_close``, ``daily_return`` and ``log_return`` added."""
    close = col("close_price")
    previous_close = col("previous_close")
    with_previous_close = closes(fact).withColumn(
        "previous_close", adjacent_day_value("close_price", -1)
    )
    # Fall back to a difference of logs when the price ratio is too extreme to represent.
    log_return = coalesce(
        finite_or_null(log1p("daily_return")), log(close) - log(previous_close)
    )
    returns = with_previous_close.withColumn("daily_return", close / previous_close - 1)
    return returns.withColumn("log_return", log_return)


def daily_returns(fact: DataFrame) -> DataFrame:
    """Compute daily returns as fractions; null when the previous calendar day has no close."""
    return with_returns(fact).select(
        "coin_id", "full_date", "close_price", "previous_close", "daily_return"
    )


def rolling_price_stats(fact: DataFrame) -> DataFrame:
    """Compute moving averages, trading range and volatility over trailing calendar-day windows.

    Averages cover 7 and 30 days; range and volatility cover 30 days.
    """
    window_7d = trailing_window(7)
    window_30d = trailing_window(30)
    return with_returns(fact).select(
        "coin_id",
        "full_date",
        avg("close_price").over(window_7d).alias("avg_7d"),
        avg("close_price").over(window_30d).alias("avg_30d"),
        F.max("close_price").over(window_30d).alias("high_30d"),
        F.min("close_price").over(window_30d).alias("low_30d"),
        count("close_price").over(window_30d).alias("closes_30d"),
        stddev_samp("daily_return").over(window_30d).alias("volatility_30d"),
    )


def max_drawdown(fact: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown with its peak, trough and recovery dates."""
    close = col("close_price")
    day = col("full_date")
    # Use the negated date as the second struct field so max() breaks ties by earliest date.
    tiebreaker = -unix_date(day)
    peaks = closes(fact).withColumn(
        "peak", F.max(struct(close, tiebreaker, day)).over(coin_days())
    )
    drawdown = (1 - close / col("peak.close_price")).alias("drawdown")
    worst_drawdown = F.max(struct(drawdown, tiebreaker, day, "peak")).over(
        Window.partitionBy("coin_id")
    )
    drawdowns = peaks.withColumn("worst", worst_drawdown)
    has_drawdown = col("worst.drawdown") > 0
    is_recovered = (
        has_drawdown
        & (day > col("worst.full_date"))
        & (close >= col("worst.peak.close_price"))
    )
    return drawdowns.groupBy("coin_id").agg(
        F.max("worst.drawdown").alias("max_drawdown"),
        F.max(when(has_drawdown, col("worst.peak.full_date"))).alias("peak_date"),
        F.max(when(has_drawdown, col("worst.full_date"))).alias("trough_date"),
        F.min(when(is_recovered, day)).alias("recovered_on"),
    )


def period_performance(
    fact: DataFrame, calendar: DataFrame, lookback_days: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compute the percent change in the latest day's closes over each of ``lookback_days``.

    The baseline is the most recent close that is at least that many days older.
    """
    with_age = closes(fact).withColumn(
        "age", datediff(latest_date_subquery(calendar), "full_date")
    )

    def close_as_of(days_ago: int) -> Column:
        return min_by("close_price", when(col("age") >= days_ago, col("age")))

    changes = [
        ((close_as_of(0) / close_as_of(n) - 1) * 100).alias(f"change_{n}d")
        for n in lookback_days
    ]
    performance = with_age.groupBy("coin_id").agg(
        F.min("age").alias("age"),
        F.max("full_date").alias("full_date"),
        close_as_of(0).alias("close_price"),
        *changes,
    )
    return performance.filter(col("age") == 0).drop("age")


def forward_fill_daily_prices(fact: DataFrame) -> DataFrame:
    """Return one row per day from each coin's first close to its last, forward-filling gaps."""
    observed_date = col("full_date")
    fill_end_date = coalesce(
        date_sub(lead(observed_date).over(coin_days()), 1), observed_date
    )
    fill_ranges = closes(fact).withColumn(
        "extra_days", datediff(fill_end_date, observed_date)
    )
    filled = fill_ranges.withColumn("age", explode(sequence(lit(0), "extra_days")))
    return filled.select(
        "coin_id",
        date_add(observed_date, "age").alias("full_date"),
        "close_price",
        observed_date.alias("observed_on"),
        (col("age") > 0).alias("is_filled"),
    )
