"""The latest-day summary: each coin's measures and its most recent rank change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, row_number, struct, when

from snapmart.operators.joins import (
    attach_attributes,
    attach_current_version,
    lookup_join,
)
from snapmart.operators.ranking import latest_date_rows
from snapmart.schemas import LABEL_COLUMNS

_QUOTE_COLUMNS = (
    "coin_id",
    *LABEL_COLUMNS,
    "full_date",
    "price_usd",
    "market_cap",
    "market_cap_rank",
    "price_change_24h",
)
SUMMARY_COLUMNS = (*_QUOTE_COLUMNS, "rank_changed_on", "previous_rank")

# SQL equivalent of :func:`daily_summary` over the stored tables, since a catalog view cannot be
# created from a DataFrame. It reads one partition each from the fact and history tables.
SUMMARY_VIEW_SQL = f"""
WITH newest AS (
    SELECT * EXCEPT (coin_name, symbol) FROM {{fact}}
    WHERE full_date = (SELECT max(full_date) FROM {{fact}})
), open_versions AS (
    SELECT coin_id, valid_from AS rank_changed_on, previous_rank FROM {{history}}
    WHERE closed_in IS NULL
)
SELECT {", ".join(_QUOTE_COLUMNS)}, rank_changed_on, previous_rank
FROM newest JOIN {{dim}} USING (coin_id) LEFT JOIN open_versions USING (coin_id)
"""


def _get_latest_quotes(fact: DataFrame, dim: DataFrame) -> DataFrame:
    latest_rows = latest_date_rows(fact).drop(*LABEL_COLUMNS)
    return attach_attributes(
        latest_rows, dim.select("coin_id", *LABEL_COLUMNS), "coin_id"
    )


def daily_summary(fact: DataFrame, dim: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize the coins on the latest fact date, with ``rank_changed_on`` and ``previous_rank``.

    ``dim`` must have one row per coin. Coins without history are kept, with nulls in those columns.
    """
    recency_window = Window.partitionBy("coin_id").orderBy(desc("valid_from"))
    # Only a coin's latest two versions are needed, and Spark drops the rest before the shuffle.
    recent_versions = history.withColumn(
        "age", row_number().over(recency_window)
    ).filter("age <= 2")
    rank_changes = recent_versions.select(
        "coin_id",
        "is_current",
        col("valid_from").alias("rank_changed_on"),
        lead("market_cap_rank").over(recency_window).alias("previous_rank"),
    )
    summary = attach_current_version(
        _get_latest_quotes(fact, dim), rank_changes, "coin_id"
    )
    return summary.select(*SUMMARY_COLUMNS)


def daily_summary_as_written(
    fact: DataFrame, dim: DataFrame, history: DataFrame
) -> DataFrame:
    """Reproduce the output of a summary view that computes the previous rank after its joins.

    Used to compare results when migrating from such a view. ``dim`` contains every label, so a
    renamed coin appears once per label. The join keeps only the current version, so
    ``previous_rank`` is null on a coin's first row and equals the current rank on the others.
    """
    first_labels = dim.groupBy("coin_id").agg(
        F.min(struct(*LABEL_COLUMNS)).alias("first_label")
    )
    quotes = lookup_join(_get_latest_quotes(fact, dim), first_labels, ["coin_id"])
    versions = history.withColumnRenamed("market_cap_rank", "version_rank")
    is_duplicate = struct(*LABEL_COLUMNS) != col("first_label")
    return attach_current_version(quotes, versions, "coin_id").select(
        *_QUOTE_COLUMNS,
        col("valid_from").alias("rank_changed_on"),
        when(is_duplicate, col("version_rank")).alias("previous_rank"),
    )
