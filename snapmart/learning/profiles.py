"""Return profiles for similarity search and market factor extraction.

A coin's profile is an L2-normalized vector of its mean-centered daily log returns, with 0 for
missing days. The dot product of two profiles approximates the correlation of their returns.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, explode, isnotnull, struct

from snapmart.analytics.prices import with_returns
from snapmart.functions.numbers import has_multiple_values
from snapmart.operators.neighbours import nearest_neighbours
from snapmart.operators.vectors import from_matrix, gram_matrix
from snapmart.session import materialize, materialize_with_metric

MIN_RETURNS = 30


@dataclass(frozen=True)
class Profiles:
    """``count`` ``rows`` of ``coin_id`` and ``profile``, with one dimension per date in ``days``."""

    rows: DataFrame
    count: int
    days: list[date]


def build_return_profiles(fact: DataFrame, min_returns: int = MIN_RETURNS) -> Profiles:
    """Build profiles for coins with at least ``min_returns`` returns that are not all equal."""
    returns = with_returns(fact).filter(isnotnull("daily_return"))
    coins = returns.groupBy("coin_id").agg(
        collect_list(struct("full_date", "log_return")).alias("returns"),
        ((F.count("*") >= min_returns) & has_multiple_values("log_return")).alias(
            "usable"
        ),
    )
    coins, count = materialize_with_metric(coins.filter("usable"), F.count("*"))
    return_days = coins.select(explode("returns.full_date")).distinct()
    days = sorted(day for (day,) in return_days.collect())
    calendar = np.array(days, dtype="datetime64[D]")

    @arrow_udf("array<double>")
    def build_profile(series: pa.Array) -> pa.Array:
        lengths = series.value_lengths().to_numpy()
        dates, log_returns = (
            field.to_numpy(zero_copy_only=False) for field in series.flatten().flatten()
        )
        coin_indices = np.repeat(np.arange(len(series)), lengths)
        matrix = np.zeros((len(series), len(calendar)))
        means = np.bincount(coin_indices, log_returns) / lengths
        matrix[coin_indices, np.searchsorted(calendar, dates)] = (
            log_returns - means[coin_indices]
        )
        return from_matrix(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))

    return Profiles(
        coins.select("coin_id", build_profile("returns").alias("profile")), count, days
    )


def find_similar_coins(profiles: Profiles, k: int = 5) -> DataFrame:
    """Find each coin's ``k`` approximate nearest neighbours by profile similarity."""
    return nearest_neighbours(materialize(profiles.rows), "coin_id", "profile", k)


def market_factors(profiles: Profiles, num_factors: int = 3) -> DataFrame:
    """Return the daily loadings of the profiles' top principal components.

    Profiles are aggregated on the cluster into a Gram matrix sized only by the number of days.
    """
    gram = gram_matrix(profiles.rows, "profile", len(profiles.days))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    # Floating-point error leaves eigenvalues of about this size where the true value is 0.
    tolerance = eigenvalues.max(initial=0.0) * len(eigenvalues) * np.finfo(float).eps
    top_indices = np.flatnonzero(eigenvalues > tolerance)[::-1][:num_factors]
    rows = []
    for factor, index in enumerate(top_indices, start=1):
        component, variance_share = eigenvectors[:, index], float(
            eigenvalues[index] / profiles.count
        )
        loadings = component * np.sign(component[np.abs(component).argmax()])
        rows += [
            (factor, day, float(loading), variance_share)
            for day, loading in zip(profiles.days, loadings)
        ]
    schema = "factor bigint, full_date date, loading double, variance_share double"
    return profiles.rows.sparkSession.createDataFrame(rows, schema)
