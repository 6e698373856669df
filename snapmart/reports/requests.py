"""Batch processing of the dashboard request log.

Most requests share a few lookup keys, so results are computed once per distinct key and
joined back to the requests. Requests logged more than once are deduplicated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    last,
    min_by,
    struct,
    when,
    zeroifnull,
)

from snapmart.functions.numbers import total, nan_to_null
from snapmart.ingest.watchlists import explode_members
from snapmart.models.star import drop_null_coin_ids, latest_date_subquery
from snapmart.operators.asof import greatest_as_of
from snapmart.operators.joins import lookup_join, salted_lookup_join
from snapmart.schemas import SNAPSHOT_ORDER
from snapmart.session import materialize


def _resolve_request_dates(
    requests: DataFrame, calendar: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    resolved_date = coalesce("selected_date", latest_date_subquery(calendar))
    deduplicated = requests.select("request_id", key_col, "selected_date").distinct()
    return materialize(
        deduplicated.select("request_id", key_col, resolved_date.alias(date_col))
    )


def rank_as_of(
    requests: DataFrame, history: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the rank version in effect for each request's coin and date, or nulls if none."""
    dated_requests = _resolve_request_dates(requests, calendar, "coin_id", "as_of_date")
    version = struct("market_cap_rank", "valid_from", "valid_to").alias("version")
    versions = drop_null_coin_ids(history).select(
        "coin_id", col("valid_from").alias("as_of_date"), version
    )
    lookup_keys = dated_requests.select("coin_id", "as_of_date").distinct()
    # Validity intervals are contiguous, so the most recently started version is in effect.
    # A coin's timeline has at most one version row and one lookup row per day.
    window = Window.partitionBy("coin_id").orderBy("as_of_date")
    timeline = versions.unionByName(lookup_keys, allowMissingColumns=True).withColumn(
        "in_force", last("version", ignorenulls=True).over(window)
    )
    results = timeline.filter(isnull("version")).select(
        "coin_id", "as_of_date", "in_force.*"
    )
    return salted_lookup_join(dated_requests, results, ["coin_id", "as_of_date"])


def quote_as_of(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each request, return the coin's latest quote both fetched and loaded by request time."""
    quotes = snapshots.select(
        "coin_id",
        greatest("fetched_at", "loaded_at").alias("requested_at"),
        struct(*SNAPSHOT_ORDER).alias("quote"),
    )
    distinct_requests = requests.select(
        "request_id", "coin_id", "requested_at"
    ).distinct()
    return greatest_as_of(
        distinct_requests, quotes, ["coin_id"], "requested_at", "quote"
    ).select(
        *distinct_requests.columns,
        "quote.fetched_at",
        "quote.price_usd",
        "quote.market_cap_rank"
    )


def get_watchlist_quotes(
    watchlist_dates: DataFrame, watchlists: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return member coins' daily ``quotes`` per distinct ``watchlist_id`` and ``full_date``."""
    lookup_keys = watchlist_dates.select("watchlist_id", "full_date").distinct()
    member_dates = lookup_join(
        explode_members(watchlists), lookup_keys, ["watchlist_id"], "inner"
    )
    return lookup_join(member_dates, quotes, ["coin_id", "full_date"], "inner")


def top_movers(value: Column) -> tuple[Column, Column]:
    """Build aggregates selecting ``value`` for the coins with the highest and lowest 24-hour change.

    Null and NaN changes are ignored, and ties are broken by lowest coin id.
    """
    change = nan_to_null("price_change_24h")

    def first_by(key: Column) -> Column:
        return min_by(value, when(key.isNotNull(), struct(key, "coin_id")))

    return first_by(-change), first_by(change)


def request_scorecards(
    requests: DataFrame, watchlists: DataFrame, fact: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute total market cap, top gainer and top loser for each request's watchlist and date."""
    dated_requests = _resolve_request_dates(
        requests, calendar, "watchlist_id", "full_date"
    )
    gainer, loser = top_movers(col("coin_id"))
    scorecards = (
        get_watchlist_quotes(dated_requests, watchlists, fact)
        .groupBy("watchlist_id", "full_date")
        .agg(
            count("*").alias("coin_count"),
            total("market_cap").alias("total_market_cap"),
            gainer.alias("top_gainer"),
            loser.alias("top_loser"),
        )
    )
    return (
        salted_lookup_join(dated_requests, scorecards, ["watchlist_id", "full_date"])
        .withColumns(
            {name: zeroifnull(name) for name in ("coin_count", "total_market_cap")}
        )
        .withColumnRenamed("full_date", "report_date")
        .drop("watchlist_id")
    )
