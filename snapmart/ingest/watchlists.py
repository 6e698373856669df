"""Helpers for configured coin watchlists."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    ceil,
    col,
    explode,
    lit,
    sequence,
    size,
    split,
    transform,
    trim,
    xxhash64,
)

from snapmart.operators.joins import lookup_join
from snapmart.sources.feed import PAGE_SIZE


def _member_ids() -> Column:
    entries = transform(split("coin_ids", ","), lambda entry: trim(entry))
    return array_distinct(array_remove(entries, ""))


def explode_members(watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and coin, trimming ids and dropping empty and duplicate ones."""
    return watchlists.select("watchlist_id", explode(_member_ids()).alias("coin_id"))


def filter_by_watchlist(
    df: DataFrame, ids: DataFrame | Iterable[str], key: str = "coin_id"
) -> DataFrame:
    """Filter rows to the given coin ids, passed as an iterable or a DataFrame with the column ``key``."""
    if isinstance(ids, DataFrame):
        return lookup_join(df, ids.select(key).dropna().distinct(), [key], "left_semi")
    return df.filter(col(key).isin(list(ids)))


def build_page_requests(
    watchlists: DataFrame, run_key: str, per_page: int = PAGE_SIZE
) -> DataFrame:
    """Build the paginated feed requests for one run of every watchlist.

    Run ids are derived from ``run_key``, such as the scheduled time. Ingest loads a run id at most
    once per day, so reusing a key retries failed runs without duplicating successful ones.
    """
    non_empty_watchlists = watchlists.select(
        "watchlist_id", _member_ids().alias("ids")
    ).filter(size("ids") > 0)
    page_numbers = sequence(lit(1), ceil(size("ids") / per_page).cast("int"))
    page_ids = F.slice("ids", (col("page") - 1) * per_page + 1, per_page)
    return non_empty_watchlists.withColumn("page", explode(page_numbers)).select(
        xxhash64(lit(run_key), "watchlist_id").alias("run_id"),
        "watchlist_id",
        "page",
        lit(per_page).alias("per_page"),
        array_join(page_ids, ",").alias("ids"),
    )
