"""Market cap rank analytics: changes, tenure, tier crossings and band transitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    trunc,
    try_subtract,
    when,
)

from snapmart.analytics.prices import coin_days, adjacent_day_value
from snapmart.models.history import previous_rank
from snapmart.models.star import drop_null_coin_ids
from snapmart.operators.joins import lookup_join
from snapmart.operators.versions import changed_rows, previous_value, validity_intervals
from snapmart.session import materialize

TIERS = (10, 100)
# Inclusive upper rank bound for each band.
BANDS = {"top_10": 10, "top_100": 100, "top_1000": 1000}


def filter_ranked_rows(fact: DataFrame) -> DataFrame:
    """Return fact rows with a non-null coin id and rank."""
    return fact.dropna(subset=["coin_id", "market_cap_rank"])


def rank_moves(history: DataFrame) -> DataFrame:
    """Return changes between consecutive rank versions. A better rank is a positive gain."""
    previous_valid_from = lag("valid_from").over(
        Window.partitionBy("coin_id").orderBy("valid_from")
    )
    rank_changes = previous_rank(drop_null_coin_ids(history)).select(
        "coin_id",
        col("valid_from").alias("moved_on"),
        "previous_rank",
        "market_cap_rank",
        try_subtract("previous_rank", "market_cap_rank").alias("places_gained"),
        datediff("valid_from", previous_valid_from).cast("long").alias("days_held"),
    )
    return rank_changes.filter(isnotnull("days_held"))


def rank_tenure(fact: DataFrame, tiers: Sequence[int] = TIERS) -> DataFrame:
    """Compute each coin's best and worst rank, days per top tier and longest streak at one rank.

    A null rank is a separate state, and the final rank is valid through the coin's last day.
    """
    rank = col("market_cap_rank")
    days = col("days")
    with_end_date = drop_null_coin_ids(fact).withColumn(
        "end", date_add(F.max("full_date").over(Window.partitionBy("coin_id")), 1)
    )
    with_previous_rank = previous_value(
        with_end_date, ["coin_id"], "full_date", "market_cap_rank"
    )
    version_starts = changed_rows(with_previous_rank, "market_cap_rank", null_safe=True)
    versions = validity_intervals(version_starts, ["coin_id"], "full_date").withColumn(
        "days", datediff(coalesce("valid_to", "end"), "valid_from").cast("long")
    )
    return versions.groupBy("coin_id").agg(
        count("*").alias("version_count"),
        F.min(rank).alias("best_rank"),
        F.max(rank).alias("worst_rank"),
        *(
            F.sum(when(rank <= n, days).otherwise(0)).alias(f"days_in_top_{n}")
            for n in tiers
        ),
        F.max(when(rank.isNotNull(), days)).alias("longest_hold_days"),
    )


def top_tier_crossings(fact: DataFrame, tiers: Sequence[int] = TIERS) -> DataFrame:
    """Find dates when a coin entered or left a top tier, relative to its previous ranked day."""
    prev_rank = lag("market_cap_rank").over(coin_days())
    with_previous_rank = filter_ranked_rows(fact).withColumn("previous_rank", prev_rank)
    by_tier = with_previous_rank.withColumn(
        "tier", explode(lit(list(tiers)).cast("array<bigint>"))
    )
    is_in_tier = col("market_cap_rank") <= col("tier")
    was_in_tier = col("previous_rank") <= col("tier")
    return by_tier.filter(is_in_tier != was_in_tier).select(
        "coin_id",
        "full_date",
        "tier",
        when(is_in_tier, "entered").otherwise("left").alias("crossing"),
        "previous_rank",
        "market_cap_rank",
    )


def rank_overtakes(fact: DataFrame, max_rank: int = 100) -> DataFrame:
    """Find coin pairs, both now within ``max_rank``, that swapped order since the previous day.

    Ranks can be tied, so the number of qualifying coins is unbounded. To avoid a self-join on
    coins, first find the ranks overtaken by each distinct (previous rank, current rank) move.
    Coins are joined back last, only to pairs of moves that actually cross.
    """
    rank = col("market_cap_rank")
    prev_rank = col("before")
    with_previous_rank = filter_ranked_rows(fact).select(
        "coin_id", "full_date", rank, adjacent_day_value(rank, -1).alias("before")
    )
    top_coins = materialize(
        with_previous_rank.filter((rank <= max_rank) & prev_rank.isNotNull())
    )
    moves = top_coins.drop("coin_id").distinct()

    best_prev_ranks = moves.groupBy("full_date", rank).agg(
        F.min(prev_rank).alias("best_before")
    )
    ranks_by_day = best_prev_ranks.groupBy("full_date").agg(
        collect_list(struct(rank, "best_before")).alias("ladder")
    )
    overtaken_ranks = F.filter(
        "ladder",
        lambda entry: (entry["market_cap_rank"] > rank)
        & (entry["best_before"] < prev_rank),
    )
    overtaking_moves = lookup_join(moves, ranks_by_day, ["full_date"], "inner").select(
        *moves.columns,
        explode(overtaken_ranks["market_cap_rank"]).alias("overtaken_rank"),
    )

    rename_map = {
        "coin_id": "overtaken_id",
        "market_cap_rank": "overtaken_rank",
        "before": "other_before",
    }
    crossing_moves = lookup_join(
        overtaking_moves,
        moves.withColumnsRenamed(rename_map),
        ["full_date", "overtaken_rank"],
        "inner",
    ).filter(col("other_before") < prev_rank)
    overtakers = lookup_join(
        crossing_moves, top_coins, ["full_date", "market_cap_rank", "before"], "inner"
    )
    overtaken = top_coins.withColumnsRenamed(rename_map)
    pairs = lookup_join(
        overtakers, overtaken, ["full_date", "overtaken_rank", "other_before"], "inner"
    )
    return pairs.select("full_date", "coin_id", "overtaken_id", rank, "overtaken_rank")


def _rank_band(rank: Column) -> Column:
    band = when(rank.isNull(), "unranked")
    for name, max_rank in BANDS.items():
        band = band.when(rank <= max_rank, name)
    return band.otherwise("tail")


def rank_band_transitions(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count coins per rank band transition between consecutive month ends.

    A coin with no rows in a month gets the 'absent' band, which captures listings and delistings.
    """
    month, absent = col("month"), lit("absent")
    month_end_bands = (
        drop_null_coin_ids(fact)
        .groupBy("coin_id", trunc("full_date", "month").alias("month"))
        .agg(_rank_band(max_by("market_cap_rank", "full_date")).alias("band"))
    )
    coin_window = Window.partitionBy("coin_id").orderBy(month)

    def adjacent_month_band(offset: int) -> Column:
        is_adjacent = lead(month, offset).over(coin_window) == add_months(month, offset)
        return when(is_adjacent, lead("band", offset).over(coin_window)).otherwise(
            absent
        )

    def build_transition(
        month_start: Column, from_band: Column, to_band: Column
    ) -> Column:
        bands = from_band.alias("from_band"), to_band.alias("to_band")
        return struct(month_start.alias("month_start"), *bands)

    entry_transition = build_transition(month, col("earlier"), col("band"))
    exit_transition = build_transition(add_months(month, 1), col("band"), absent)
    with_adjacent_bands = month_end_bands.withColumns(
        {"earlier": adjacent_month_band(-1), "later": adjacent_month_band(1)}
    )
    transitions = with_adjacent_bands.select(
        inline(array(entry_transition, when(col("later") == absent, exit_transition)))
    )
    first_day, last_day = (
        calendar.agg(agg_fn("full_date")).scalar() for agg_fn in (F.min, F.max)
    )
    transition_counts = (
        transitions.filter(
            (col("month_start") > first_day) & (col("month_start") <= last_day)
        )
        .groupBy("month_start", "from_band", "to_band")
        .agg(count("*").alias("coin_count"))
    )
    from_band_window = Window.partitionBy("month_start", "from_band")
    return transition_counts.withColumn(
        "share", col("coin_count") / F.sum("coin_count").over(from_band_window)
    )
