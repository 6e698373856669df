"""Entry points for running data quality checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from snapmart.models.queries import calendar, daily_fact
from snapmart.quality import identity, loads, quotes
from snapmart.sources.inputs import read_snapshots


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics for the loaded snapshots."""
    return loads.load_audit(read_snapshots(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a coin has no snapshots."""
    return loads.coverage_gaps(
        read_snapshots(spark, data_dir), calendar(spark, data_dir)
    )


def stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a coin's closing price did not change."""
    return quotes.stale_prices(daily_fact(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated quotes that deviate sharply from both the previous and next quote."""
    return quotes.price_spikes(read_snapshots(spark, data_dir))


def feed_rank_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's rank with the rank computed from stored market caps."""
    return quotes.feed_rank_audit(daily_fact(spark, data_dir))


def reported_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's 24-hour change against the price stored a day earlier."""
    return quotes.reported_change_audit(read_snapshots(spark, data_dir))


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers shared by multiple coins."""
    return identity.symbol_collisions(read_snapshots(spark, data_dir))


def coin_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same asset, following id changes and renames transitively."""
    return identity.coin_identity_groups(read_snapshots(spark, data_dir))
