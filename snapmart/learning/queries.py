"""Queries that fit machine learning models on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapmart.learning import anomalies, forecasts, profiles, segments
from snapmart.models.queries import daily_fact
from snapmart.sources.inputs import read_snapshots

# Default cutoff: forecasts train on the days before this date and predict the rest.
HOLDOUT_START_DATE = date(2024, 3, 1)


def approx_similar_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's five approximate nearest neighbours by daily returns."""
    return profiles.find_similar_coins(
        profiles.build_return_profiles(daily_fact(spark, data_dir))
    )


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of the coins' daily returns."""
    return profiles.market_factors(
        profiles.build_return_profiles(daily_fact(spark, data_dir))
    )


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into four segments by volatility, market cap and turnover."""
    return segments.coin_segments(daily_fact(spark, data_dir))


def rank_move_forecast(
    spark: SparkSession, data_dir: str, cut: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict each coin's next-day rank move probabilities (up, same, down) and log the loss."""
    return forecasts.rank_move_forecast(daily_fact(spark, data_dir), cut).predictions


def volume_forecast(
    spark: SparkSession, data_dir: str, cut: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict each coin's next-day volume and log the loss."""
    return forecasts.volume_forecast(daily_fact(spark, data_dir), cut).predictions


def forecast_scores(
    spark: SparkSession, data_dir: str, cut: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each forecast's test loss and the loss of its naive baseline."""
    return forecasts.forecast_scores(daily_fact(spark, data_dir), cut)


def snapshot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each snapshot's metrics deviate from its coin's baseline."""
    return anomalies.snapshot_anomaly_scores(read_snapshots(spark, data_dir))
