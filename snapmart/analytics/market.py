"""Market-wide metrics: breadth, concentration and calendar rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    min_by,
    try_divide,
    when,
)

from snapmart.functions.dates import with_date_parts
from snapmart.functions.numbers import finite_or_null, is_finite, is_positive
from snapmart.models.star import drop_null_coin_ids
from snapmart.operators.joins import lookup_join
from snapmart.operators.ordered import with_row_number, with_running_aggregates
from snapmart.session import materialize


def filter_valid_market_caps(fact: DataFrame) -> DataFrame:
    """Return fact rows with a non-null coin id and a valid market cap."""
    return drop_null_coin_ids(fact).filter(is_positive("market_cap"))


def market_breadth(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, unchanged coins, median change and advance-decline line.

    The median is exact. It is computed from row numbers because Spark's built-in exact median
    holds all of a day's values in one task's memory.
    """
    change = col("price_change_24h")
    changes = (
        drop_null_coin_ids(fact)
        .filter(is_finite(change))
        .select("full_date", change, "coin_id")
    )
    numbered = with_row_number(
        changes, ["full_date"], [change, "coin_id"], size="coins"
    )
    is_median_row = F.abs(2 * col("position") - col("coins") - 1) <= 1
    breadth = numbered.groupBy("full_date").agg(
        count_if(change > 0).alias("advancers"),
        count_if(change < 0).alias("decliners"),
        count_if(change == 0).alias("unchanged"),
        avg(when(is_median_row, change)).alias("median_change"),
    )
    all_days = calendar.select("full_date").join(breadth, "full_date", "left")
    cumulative_net = F.sum(col("advancers") - col("decliners")).over(
        Window.orderBy("full_date")
    )
    zero_filled = all_days.fillna(0, ["advancers", "decliners", "unchanged"])
    return zero_filled.withColumn("advance_decline_line", cumulative_net)


def market_dominance(fact: DataFrame) -> DataFrame:
    """Compute daily market concentration metrics.

    Includes the largest coin and its share, the top-10 share, the Herfindahl-Hirschman index,
    and the minimum number of coins covering 90% of total market cap.
    """
    cap = col("market_cap")
    day_cap = col("day_cap")
    position = col("position")
    market_caps = materialize(
        filter_valid_market_caps(fact).select("full_date", "coin_id", cap)
    )
    # Safe to broadcast: the totals have only one row per day.
    daily_totals = broadcast(
        market_caps.groupBy("full_date").agg(F.sum(cap).alias("day_cap"))
    )
    cumulative_caps = with_running_aggregates(
        market_caps,
        ["full_date"],
        [cap.desc(), "coin_id"],
        position=("sum", lit(1)),
        reached=("sum", cap),
    )
    share = cap / day_cap
    covers_90_percent = col("reached") * 10 >= day_cap * 9
    return (
        lookup_join(cumulative_caps, daily_totals, ["full_date"])
        .groupBy("full_date")
        .agg(
            count("*").alias("coin_count"),
            min_by("coin_id", position).alias("leader_id"),
            F.max(share).alias("leader_share"),
            F.sum(when(position <= 10, share)).alias("top_10_share"),
            F.sum(share * share).alias("concentration"),
            F.min(when(covers_90_percent, position)).alias("coins_for_90_percent"),
        )
    )


def calendar_rollup(fact: DataFrame, dim_coin: DataFrame) -> DataFrame:
    """Aggregate volume and mean market cap by coin and month, by month, by year and overall.

    Coarser levels are rolled up from the coin-month grain, so the fact table is aggregated once.
    """
    coin_months = (
        with_date_parts(drop_null_coin_ids(fact))
        .groupBy("year", "month", "coin_id")
        .agg(
            count("*").alias("days"),
            F.sum(finite_or_null("volume_24h")).alias("volume"),
            F.sum(finite_or_null("market_cap")).alias("cap_sum"),
            count(finite_or_null("market_cap")).alias("cap_days"),
        )
    )
    levels = lit(["coin_month", "month", "year", "all"])
    rolled_up = coin_months.rollup("year", "month", "coin_id").agg(
        get(levels, bit_count(grouping_id())).alias("rollup_level"),
        F.sum("days").alias("coin_days"),
        count_distinct("coin_id").alias("coin_count"),
        F.sum("volume").alias("total_volume"),
        try_divide(F.sum("cap_sum"), F.sum("cap_days")).alias("avg_market_cap"),
    )
    coin_names = drop_null_coin_ids(dim_coin).select("coin_id", "coin_name")
    return lookup_join(rolled_up, coin_names, ["coin_id"]).select(
        "rollup_level",
        "coin_id",
        "coin_name",
        "year",
        "month",
        "coin_days",
        "coin_count",
        "total_volume",
        "avg_market_cap",
    )
