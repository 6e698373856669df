"""Queries that compute the models and their intermediate steps from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from snapmart.functions import dates
from snapmart.models import history, star, summary
from snapmart.operators import joins, ranking, versions
from snapmart.reports.days import filter_snapshots_by_day
from snapmart.schemas import RAW_COLUMNS
from snapmart.session import materialize
from snapmart.sources.inputs import read_snapshots


def daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily fact table from the input snapshots without persisting it."""
    return star.fct_prices(read_snapshots(spark, data_dir))


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the input snapshots without persisting it."""
    return star.dim_date(read_snapshots(spark, data_dir))


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rank history from the input snapshots without persisting it."""
    return history.dim_coin_history(daily_fact(spark, data_dir))


def dim_coin_history_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rank history with null-safe comparison, so that it reproduces every daily rank."""
    return history.dim_coin_history(daily_fact(spark, data_dir), null_safe=True)


def coin_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each coin's name and symbol history, so that reports can show point-in-time labels."""
    return history.coin_name_history(read_snapshots(spark, data_dir))


def daily_summary_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary with one row per label and no true previous rank, to validate a migration."""
    fact = materialize(daily_fact(spark, data_dir))
    labels = star.dim_coin(read_snapshots(spark, data_dir))
    return summary.daily_summary_as_written(
        fact, labels, history.dim_coin_history(fact)
    )


def utc_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct fetch timestamp with its UTC date."""
    fetch_times = read_snapshots(spark, data_dir).select("fetched_at").distinct()
    return fetch_times.withColumn("full_date", dates.utc_day("fetched_at"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC year, month and day of each distinct fetch timestamp."""
    return dates.with_date_parts(utc_day(spark, data_dir))


def latest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each coin and day, with all raw columns."""
    snapshots = read_snapshots(spark, data_dir).select(*RAW_COLUMNS)
    return ranking.latest_per_day(snapshots, ["coin_id"], "fetched_at")


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date that has snapshots."""
    return ranking.latest_date(calendar(spark, data_dir))


def latest_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows for the latest date."""
    return star.fct_prices(filter_snapshots_by_day(read_snapshots(spark, data_dir)))


def previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily rank with the coin's rank on its previous reported day."""
    ranks = daily_fact(spark, data_dir).select(
        "coin_id", "full_date", "market_cap_rank"
    )
    return versions.previous_value(ranks, ["coin_id"], "full_date", "market_cap_rank")


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily ranks that start a new version."""
    return versions.changed_rows(previous_value(spark, data_dir), "market_cap_rank")


def validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily ranks that start a new version, with their validity intervals."""
    return versions.validity_intervals(
        changed_rows(spark, data_dir), ["coin_id"], "full_date"
    )


def current_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's current rank version."""
    return rank_history(spark, data_dir).filter(versions.current_flag("valid_to"))


def previous_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rank version with the preceding version's rank."""
    return history.previous_rank(rank_history(spark, data_dir))


def attach_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to its coin's latest name and symbol."""
    labels = star.dim_coin(read_snapshots(spark, data_dir), latest_only=True)
    return joins.attach_attributes(daily_fact(spark, data_dir), labels, "coin_id")


def attach_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to its coin's current rank and the date that rank took effect."""
    fact = materialize(daily_fact(spark, data_dir))
    rank_versions = history.dim_coin_history(fact).withColumnsRenamed(
        {"market_cap_rank": "current_rank", "valid_from": "rank_changed_on"}
    )
    return joins.attach_current_version(fact, rank_versions, "coin_id")
