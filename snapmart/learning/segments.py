"""K-means clustering of coins by volatility, market cap and turnover."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    isnotnull,
    lit,
    log,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from snapmart.analytics.prices import with_returns
from snapmart.functions.numbers import is_positive, has_multiple_values
from snapmart.session import materialize

FEATURE_COLUMNS = ("volatility", "log_cap", "log_turnover")
MIN_DAYS = 30
COINS_PER_TASK = 100_000
SEEDS = range(20)


def compute_coin_features(fact: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compute features for coins with at least ``min_days`` days of valid return, cap and volume."""
    is_valid = (
        isnotnull("daily_return")
        & is_positive("market_cap")
        & is_positive("volume_24h")
    )
    return (
        with_returns(fact)
        .filter(is_valid)
        .groupBy("coin_id")
        .agg(
            stddev_samp("log_return").alias("volatility"),
            avg(log("market_cap")).alias("log_cap"),
            avg(log("volume_24h") - log("market_cap")).alias("log_turnover"),
            F.count("*").alias("days"),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )


def _standardize_features(coins: DataFrame) -> DataFrame:
    """Add a ``point`` column with the features scaled to zero mean and unit variance.

    K-means initialization depends on partitioning, so the rows are
    repartitioned and sorted deterministically to make it reproducible.
    """
    moments = [
        struct(avg(name), when(has_multiple_values(name), stddev_pop(name)))
        for name in FEATURE_COLUMNS
    ]
    count, *feature_stats = coins.agg(F.count("*"), *moments).first()
    scaled_features = [
        F.round((col(name) - mean) / stddev, 9) if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    ]
    num_partitions = max(1, math.ceil(count / COINS_PER_TASK))
    partitioned = coins.repartition(num_partitions, "coin_id").sortWithinPartitions(
        "coin_id"
    )
    return materialize(partitioned.withColumn("point", array(scaled_features)))


def _assign_clusters(points: DataFrame, num_segments: int) -> DataFrame:
    """Add a ``cluster`` id. No cluster is empty; k is capped at the number of distinct points."""
    k = points.select("point").distinct().limit(num_segments).count()
    if k < 2:
        return points.withColumn("cluster", lit(0))
    features = points.withColumn("features", array_to_vector("point"))
    for seed in SEEDS:
        kmeans = KMeans(k=k, seed=seed, maxIter=300, tol=1e-3, predictionCol="cluster")
        model = kmeans.fit(features)
        if min(model.summary.clusterSizes) > 0:
            return model.transform(features)
    raise RuntimeError(f"No start of k-means filled all {k} segments.")


def coin_segments(fact: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return coin features and a deterministic k-means ``segment``, numbered by rising volatility."""
    clustered = _assign_clusters(
        _standardize_features(materialize(compute_coin_features(fact))), num_segments
    )
    means = clustered.groupBy("cluster").agg(*map(avg, FEATURE_COLUMNS)).collect()
    clusters_by_volatility = [
        row["cluster"] for row in sorted(means, key=lambda row: row[1:])
    ]
    segment = array_position(
        lit(clusters_by_volatility).cast("array<int>"), col("cluster")
    )
    return clustered.select("coin_id", *FEATURE_COLUMNS, segment.alias("segment"))
