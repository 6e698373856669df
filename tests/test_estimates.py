"""Test sketches and ML models against exact in-memory results or held-out data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, exp, lit, randn, sin, timestamp_millis, when

from snapmart.analytics import queries as analytics
from snapmart.analytics import sketches
from snapmart.learning import anomalies, forecasts, profiles, queries, segments
from snapmart.models.queries import daily_fact
from snapmart.models.star import fct_prices
from snapmart.sources.inputs import read_snapshots
from tests.compare import (
    assert_same_rows,
    collect_column,
    reference_result,
    collect_rows,
)
from tests.market import (
    FEB_28,
    FEB_29,
    MAR_01,
    MAR_03,
    MARKET_SNAPSHOTS,
    create_df,
    quote,
)


def make_daily_snapshots(
    coin_id: str, prices: list[float], ranks=lambda day: 1
) -> list[tuple]:
    """Return one snapshot per day from 2024-01-01, with a constant supply."""
    days = (date(2024, 1, 1) + timedelta(days=offset) for offset in range(len(prices)))
    return [
        quote(coin_id, f"{day:%m-%d} 12:00", price, 10 * price, ranks(offset))
        for offset, (day, price) in enumerate(zip(days, prices))
    ]


def test_approx_active_coins_is_within_five_percent(spark, data_dir):
    snapshots = reference_result("snapshots", data_dir).to_pandas()
    estimates = collect_rows(analytics.approx_active_coins(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in estimates],
        snapshots.groupby("snapshot_date").size().items(),
    )
    for day, _, *counts in estimates:
        for window_days, estimate in zip((1, 7, 30), counts):
            window = snapshots[
                snapshots.snapshot_date.between(day - timedelta(window_days - 1), day)
            ]
            exact_count = window.coin_id.nunique()
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_stored_sketches_estimate_distinct_coins_for_any_date_range(spark, warehouse):
    large_batch = [quote(f"coin-{i}", "03-02 12:00") for i in range(40_000)]
    sketches.store_coin_sketches(warehouse, create_df(spark, MARKET_SNAPSHOTS))
    sketches_df = sketches.store_coin_sketches(warehouse, create_df(spark, large_batch))
    assert (
        sketches.estimate_distinct_coins(sketches_df, FEB_29, MAR_01).first().coins == 4
    )
    full_range_df = sketches.estimate_distinct_coins(sketches_df, FEB_28, MAR_03)
    assert full_range_df.first().coins == pytest.approx(40_006, 0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    snapshots = reference_result("snapshots", data_dir).to_pandas()
    changes = (
        snapshots[np.isfinite(snapshots.price_change_24h)]
        .groupby("snapshot_date")
        .price_change_24h
    )
    estimates = collect_rows(analytics.approx_change_quantiles(spark, data_dir))
    assert_same_rows([row[:2] for row in estimates], changes.size().items())
    for day, count, *quantiles in estimates:
        values = changes.get_group(day).to_numpy()
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(values)
        for probability, estimate in zip(sketches.QUANTILES.values(), quantiles):
            assert (values < estimate).sum() <= (probability + 0.01) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.01) * count - 1


def compute_exact_profiles(data_dir: str) -> pd.DataFrame:
    returns = reference_result("daily_returns", data_dir).to_pandas()
    log_returns = np.log1p(
        returns.pivot(index="coin_id", columns="full_date", values="daily_return")
    )
    log_returns = log_returns[
        (log_returns.count(axis=1) >= 30) & (log_returns.nunique(axis=1) > 1)
    ].dropna(axis=1, how="all")
    centred = log_returns.sub(log_returns.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def test_approx_similar_coins_are_close_to_exact_nearest_neighbours(spark, data_dir):
    exact_profiles = compute_exact_profiles(data_dir)
    exact_similarity = exact_profiles @ exact_profiles.T - 9 * np.eye(
        len(exact_profiles)
    )
    actual = (
        queries.approx_similar_coins(spark, data_dir)
        .orderBy("position")
        .toArrow()
        .to_pandas()
    )
    assert set(actual.coin_id) == set(exact_profiles.index)
    for coin, peers in actual.groupby("coin_id"):
        assert peers.position.tolist() == [1, 2, 3, 4, 5] and peers.peer_id.is_unique
        assert peers.similarity.is_monotonic_decreasing
        np.testing.assert_allclose(
            peers.similarity, exact_similarity.loc[coin, peers.peer_id], atol=1e-9
        )
    assert (
        actual.similarity.sum()
        >= 0.95 * np.sort(exact_similarity.to_numpy())[:, -5:].sum()
    )


def test_factors_are_the_leading_singular_vectors(spark, data_dir):
    exact_profiles = compute_exact_profiles(data_dir)
    _, singular_values, components = np.linalg.svd(exact_profiles, full_matrices=False)
    actual = queries.market_factors(spark, data_dir).toArrow().to_pandas()
    loadings = actual.pivot(index="factor", columns="full_date", values="loading")
    assert loadings.index.tolist() == [1, 2, 3] and loadings.columns.equals(
        exact_profiles.columns
    )
    sign_normalized = [
        vector * np.sign(max(vector, key=abs)) for vector in components[:3]
    ]
    np.testing.assert_allclose(loadings, sign_normalized, atol=1e-8)
    variance_shares = actual.groupby("factor").variance_share.max()
    np.testing.assert_allclose(
        variance_shares, singular_values[:3] ** 2 / len(exact_profiles)
    )


def test_perfectly_correlated_coins_yield_one_factor(spark):
    prices = [1.0 + day % 3 for day in range(40)]
    rows = (
        make_daily_snapshots("a", prices)
        + make_daily_snapshots("b", prices)
        + make_daily_snapshots("pegged", [1.0] * 40)
    )
    factors_df = profiles.market_factors(
        profiles.build_return_profiles(fct_prices(create_df(spark, rows)))
    )
    assert_same_rows(
        factors_df.select("factor", "variance_share").distinct(), [(1, 1.0)]
    )


def test_segments_are_converged_ordered_and_deterministic(spark, scattered, data_dir):
    returns = reference_result("daily_returns", data_dir)
    fact = reference_result("fct_prices", data_dir)
    daily = returns.join(fact, ["coin_id", "full_date"])
    daily = daily.to_pandas().dropna(subset="daily_return")
    daily = daily.query("0 < market_cap < inf and 0 < volume_24h < inf")
    features = pd.DataFrame(
        {
            "volatility": np.log1p(daily.daily_return).groupby(daily.coin_id).std(),
            "log_cap": np.log(daily.market_cap).groupby(daily.coin_id).mean(),
            "log_turnover": np.log(daily.volume_24h / daily.market_cap)
            .groupby(daily.coin_id)
            .mean(),
        }
    )[daily.groupby("coin_id").size() >= 30]
    result = queries.coin_segments(spark, data_dir).toArrow()
    actual = result.to_pandas().set_index("coin_id").sort_index()
    pd.testing.assert_frame_equal(actual.drop(columns="segment"), features)

    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(actual.segment).mean()
    assert (
        centroids.index.tolist() == [1, 2, 3, 4]
        and centroids.volatility.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) + 1 == actual.segment).mean() >= 0.98

    repartitioned_df = read_snapshots(scattered, data_dir).repartition(5)
    assert_same_rows(segments.coin_segments(fct_prices(repartitioned_df)), result)


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, kinds):
    amplitudes = [*range(kinds), *[0] * 20]
    rows = [
        row
        for i, amplitude in enumerate(amplitudes)
        for row in make_daily_snapshots(
            f"c{i:02}", [1.0 + amplitude * (day % 2) for day in range(35)]
        )
    ]
    segments_df = segments.coin_segments(fct_prices(create_df(spark, rows)))
    assert collect_column(segments_df, "segment", "coin_id") == [
        amplitude + 1 for amplitude in amplitudes
    ]


def examples(
    data_dir: str, measure: str, filter_expr: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return training and held-out rows pairing each day's measure (``now``) with the ``next``."""
    fact = (
        reference_result("fct_prices", data_dir)
        .to_pandas()
        .rename(columns={measure: "now"})
    )
    daily = fact[["coin_id", "full_date", "now"]].dropna().query(filter_expr)
    next_day = daily.assign(full_date=daily.full_date - timedelta(1)).rename(
        columns={"now": "next"}
    )
    pairs = daily.merge(next_day)
    return pairs[pairs.full_date < FEB_29], pairs[pairs.full_date >= FEB_29]


def test_rank_forecast_beats_class_prior_baseline(spark, data_dir):
    training, held_out = (
        split.assign(
            actual_move=np.sign(split.next - split.now).map(
                {-1: "up", 0: "same", 1: "down"}
            )
        )
        for split in examples(data_dir, "market_cap_rank", "now < inf")
    )
    forecast = forecasts.rank_move_forecast(daily_fact(spark, data_dir), MAR_01)
    predictions = forecast.predictions.toArrow().to_pandas()
    assert len(predictions.merge(held_out)) == len(predictions) == len(held_out)
    probabilities = predictions[["p_up", "p_same", "p_down"]]
    assert (probabilities > 0).all(axis=None) and np.allclose(
        probabilities.sum(axis=1), 1
    )
    true_class_probs = [
        row[f"p_{row['actual_move']}"] for row in predictions.to_dict("records")
    ]
    class_priors = predictions.actual_move.map(
        training.actual_move.value_counts(normalize=True)
    )
    losses = (-np.log(true_class_probs).mean(), -np.log(class_priors).mean())
    assert (forecast.loss, forecast.baseline_loss) == pytest.approx(losses)
    assert len(predictions) < 1000 or forecast.loss < 0.95 * forecast.baseline_loss


def test_volume_forecast_beats_naive_baseline(spark, data_dir):
    _, held_out = examples(data_dir, "volume_24h", "0 < now < inf")
    forecast = forecasts.volume_forecast(daily_fact(spark, data_dir), MAR_01)
    observed_df = forecast.predictions.drop("predicted_volume")
    assert_same_rows(observed_df, held_out.itertuples(index=False))
    predictions = forecast.predictions.toArrow().to_pandas()
    assert predictions.predicted_volume.between(0, math.inf, inclusive="neither").all()
    estimates = (predictions.predicted_volume, predictions.volume_24h)
    losses = [
        (np.log(estimate / predictions.actual_volume) ** 2).mean()
        for estimate in estimates
    ]
    assert [forecast.loss, forecast.baseline_loss] == pytest.approx(losses)
    assert len(predictions) < 1000 or forecast.loss < 0.8 * forecast.baseline_loss


def test_both_forecasts_report_a_loss_below_their_baseline(spark, regular):
    below_baseline_df = queries.forecast_scores(spark, regular).where(
        "held_out_loss < baseline_loss"
    )
    assert collect_column(below_baseline_df, "forecast") == [
        "rank_move_forecast",
        "volume_forecast",
    ]


@pytest.mark.parametrize(
    "forecast", [forecasts.rank_move_forecast, forecasts.volume_forecast]
)
def test_forecasts_do_not_leak_future_data(spark, regular, forecast):
    fact_df = daily_fact(spark, regular)
    is_future = col("full_date") > MAR_03
    measures = fact_df.columns[2:]
    multiplier = when(is_future, 7).otherwise(1)
    perturbed_df = fact_df.withColumns(
        {name: multiplier * col(name) for name in measures}
    )
    original, perturbed = (
        forecast(df, MAR_01)
        .predictions.where(~is_future)
        .orderBy("coin_id", "full_date")
        .toPandas()
        for df in (fact_df, perturbed_df)
    )
    np.testing.assert_allclose(
        original.filter(regex="^p"), perturbed.filter(regex="^p"), rtol=1e-6
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.rank_move_forecast, forecasts.volume_forecast]
)
def test_forecasts_handle_limited_training_data(spark, forecast):
    steady_then_falling = make_daily_snapshots(
        "a", [1.0] * 65, ranks=lambda day: max(day - 58, 1)
    )
    fact_df = fct_prices(create_df(spark, steady_then_falling))
    predictions = forecast(fact_df, MAR_01).predictions.toPandas().filter(regex="^p")
    assert len(predictions) == 5 and (predictions > 0).all(axis=None)
    assert forecast(fact_df, date(2024, 1, 3)).predictions.count() == 63
    assert forecast(fact_df, date(2024, 1, 2)).predictions.isEmpty()


def test_only_injected_anomalies_are_flagged(spark):
    rng, price, rows = random.Random(9), 100.0, []
    for row in make_daily_snapshots("a", [1.0] * 80):
        change = rng.gauss(0, 3)
        price *= 1 + change / 100
        volume = price * 100 * math.exp(rng.gauss(0, 0.3))
        rows.append([*row[:3], price, price * 1000, 1, volume, change, *row[8:]])
    rows[10][4] *= 2
    rows[20][6] *= 500
    rows[30][3:5] = rows[30][3] * 10, rows[30][4] * 10
    rows[40][7] = 90.0
    rows[50][3] = 0.0
    rows[60][3:8] = [None] * 5
    scores_df = anomalies.snapshot_anomaly_scores(
        create_df(spark, list(map(tuple, rows)) * 2)
    )
    assert scores_df.count() == len(rows)
    reasons = collect_column(scores_df.where("is_anomaly"), "reason", "fetched_at")
    assert reasons == ["supply", "turnover", "price", "change", "impossible_value"]


def test_detects_one_outlier_per_day_in_high_frequency_data(spark):
    polls_per_day, poll_id = 3000, col("id")
    true_price = 100 * exp(0.05 * sin(poll_id / polls_per_day) + 0.002 * randn(1))
    is_outlier = poll_id % polls_per_day == 1234
    outlier_multiplier = when(poll_id < 16 * polls_per_day, 10).otherwise(0.1)
    snapshots_df = spark.range(20 * polls_per_day).select(
        lit("hot").alias("coin_id"),
        timestamp_millis(poll_id * (86_400_000 // polls_per_day)).alias("fetched_at"),
        (true_price * when(is_outlier, outlier_multiplier).otherwise(1)).alias(
            "price_usd"
        ),
        (true_price * 1e6).alias("market_cap"),
        (true_price * 1e5 * exp(0.1 * randn(2))).alias("volume_24h"),
        (5 * (sin(poll_id / polls_per_day) - sin(poll_id / polls_per_day - 1))).alias(
            "price_change_24h"
        ),
    )
    flagged_df = anomalies.snapshot_anomaly_scores(snapshots_df).where("is_anomaly")
    assert [
        not 50 < price < 500 for price in collect_column(flagged_df, "price_usd")
    ] == [True] * 20


def test_flags_known_price_spikes_with_low_overall_anomaly_rate(spark, regular):
    scores_df = queries.snapshot_anomaly_scores(spark, regular)
    flagged = {row[:3] for row in collect_rows(scores_df.where("is_anomaly"))}
    assert {
        row[:3] for row in collect_rows(reference_result("price_spikes", regular))
    } <= flagged
    assert len(flagged) < 0.03 * scores_df.count()
