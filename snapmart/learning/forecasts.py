"""Next-day forecasts of a coin's rank and volume.

An example is a coin-day with data for the next calendar day. Examples whose next day is before
the cutoff date form the training set; the rest form the test set. All features are
backward-looking, so no prediction uses a snapshot fetched after its own day.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    exp,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
)

from snapmart.analytics.prices import coin_days, adjacent_day_value, trailing_window
from snapmart.analytics.ranks import filter_ranked_rows
from snapmart.functions.numbers import clip_symmetric, is_positive, safe_log
from snapmart.models.star import drop_null_coin_ids
from snapmart.session import materialize, materialize_with_metric

log = logging.getLogger(__name__)

MOVE_CLASSES = ("up", "same", "down")
# Weight of the class priors blended into each forecast, so that no probability is 0.
REG_PARAM = 0.02
# Bound on predicted log values, so that exponentiating them cannot overflow a double.
MAX_LOG_VALUE = 700.0


@dataclass(frozen=True)
class Forecast:
    """Test set predictions, with the mean loss of the model and of a naive baseline."""

    predictions: DataFrame
    loss: float | None
    baseline_loss: float | None


def _train_test_split(
    df: DataFrame, columns: Sequence[str], features: Sequence[Column], cut: date
) -> tuple[DataFrame, DataFrame]:
    """Split the rows with a non-null ``label`` into training and test sets by date."""
    featurized = df.select(
        "coin_id", "full_date", *columns, "label", array(features).alias("x")
    )
    examples = materialize(featurized.filter(isnotnull("label")))
    examples = examples.withColumn("features", array_to_vector("x"))
    is_train = date_add("full_date", 1) < lit(cut)
    return examples.filter(is_train), examples.filter(~is_train)


def _evaluate_forecast(
    name: str,
    predictions: DataFrame,
    columns: Sequence[str],
    loss: Column,
    baseline_loss: Column,
) -> Forecast:
    with_losses = predictions.select(
        *columns, loss.alias("loss"), baseline_loss.alias("baseline")
    )
    materialized, losses = materialize_with_metric(
        with_losses, array(avg("loss"), avg("baseline"))
    )
    log.info("%s forecast: held-out loss %s, baseline %s", name, *losses)
    return Forecast(materialized.select(*columns), *losses)


def _rank_features() -> list[Column]:
    """Build features for a coin's size, rank stability, and how far its rank lags its market cap."""
    log_rank = col("log_rank")
    log_cap = col("log_cap")
    last_move = col("last_step")

    def log_odds_unchanged(days: int) -> Column:
        unchanged = count_if(last_move == 0).over(trailing_window(days)) + 0.5
        changed = count_if(last_move != 0).over(trailing_window(days)) + 0.5
        return F.log(unchanged / changed)

    return [
        log_rank,
        log_odds_unchanged(7),
        log_odds_unchanged(60),
        clip_symmetric(last_move, 1.0),
        clip_symmetric(F.abs(last_move), 1.0),
        clip_symmetric(log_rank - avg(log_rank).over(trailing_window(7)), 0.3),
        clip_symmetric(log_cap - lag(log_cap).over(coin_days()), 0.15),
        clip_symmetric(log_cap - avg(log_cap).over(trailing_window(3)), 0.15),
        clip_symmetric(log_cap - avg(log_cap).over(trailing_window(7)), 0.3),
        clip_symmetric(col("price_change_24h") / 100, 0.15),
    ]


def rank_move_forecast(fact: DataFrame, cut: date) -> Forecast:
    """Predict the probability of each rank move (up, same, down) with logistic regression.

    The loss is the log loss of the actual move. The baseline predicts the training set's
    class frequencies for every example.
    """
    rank = col("market_cap_rank")
    next_rank = adjacent_day_value(rank, 1)
    prev_rank = lag(rank).over(coin_days())

    def direction(start: Column, end: Column) -> Column:
        return (end > start).cast("double") - (end < start).cast("double")

    labeled = filter_ranked_rows(fact).withColumns(
        {
            "label": direction(rank, next_rank) + 1,
            "last_step": direction(prev_rank, rank),
            "log_rank": F.log(greatest(rank, lit(1))),
            "log_cap": safe_log("market_cap"),
        }
    )
    train_df, test_df = _train_test_split(labeled, [], _rank_features(), cut)
    label_counts = dict(train_df.groupBy("label").count().collect())
    counts = [label_counts.get(index, 0) for index in range(len(MOVE_CLASSES))]
    priors = lit([count / max(sum(counts), 1) for count in counts])
    if len(label_counts) > 1:
        model = LogisticRegression(family="multinomial", maxIter=15, regParam=1e-4).fit(
            train_df
        )
        predictions = model.transform(test_df).withColumn(
            "chances", vector_to_array("probability")
        )
    else:
        predictions = test_df.filter(lit(bool(label_counts))).withColumn(
            "chances", priors
        )

    probabilities = {
        f"p_{move}": (1 - REG_PARAM) * coalesce(get("chances", index), lit(0.0))
        + REG_PARAM * (counts[index] + 1) / (sum(counts) + len(MOVE_CLASSES))
        for index, move in enumerate(MOVE_CLASSES)
    }
    actual = col("label").cast("int")
    return _evaluate_forecast(
        "Rank move",
        predictions.withColumns(
            {"actual_move": get(lit(list(MOVE_CLASSES)), actual), **probabilities}
        ),
        ["coin_id", "full_date", "actual_move", *probabilities],
        loss=-F.log(get(array(*probabilities), actual)),
        baseline_loss=coalesce(-F.log(get(priors, actual)), lit(float("inf"))),
    )


def volume_forecast(fact: DataFrame, cut: date) -> Forecast:
    """Predict next-day volume by regressing its log growth on trailing means and the weekday.

    The loss is the squared log ratio of predicted to actual volume. The baseline
    carries the current day's volume forward.
    """
    log_volume = F.log("volume_24h")
    traded = drop_null_coin_ids(fact).filter(is_positive("volume_24h"))
    labeled = traded.withColumn(
        "actual_volume", adjacent_day_value("volume_24h", 1)
    ).withColumn("label", F.log("actual_volume") - log_volume)
    features = [
        *(
            avg(log_volume).over(trailing_window(days)) - log_volume
            for days in (3, 7, 28)
        ),
        *(
            (F.weekday("full_date") == weekday).cast("double")
            for weekday in range(1, 7)
        ),
        F.abs(clip_symmetric(col("price_change_24h") / 100, 0.3)),
        clip_symmetric(
            safe_log("market_cap")
            - avg(safe_log("market_cap")).over(trailing_window(28)),
            1.0,
        ),
    ]
    volume_columns = ["volume_24h", "actual_volume"]
    train_df, test_df = _train_test_split(labeled, volume_columns, features, cut)
    if train_df.isEmpty():
        predictions = test_df.limit(0).withColumn("prediction", lit(0.0))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(train_df)
            .transform(test_df)
        )
    predicted_volume = exp(
        clip_symmetric(log_volume + col("prediction"), MAX_LOG_VALUE)
    )
    return _evaluate_forecast(
        "Volume",
        predictions.withColumn("predicted_volume", predicted_volume),
        ["coin_id", "full_date", *volume_columns, "predicted_volume"],
        loss=F.pow(F.log("predicted_volume") - F.log("actual_volume"), 2),
        baseline_loss=F.pow("label", 2),
    )


def forecast_scores(fact: DataFrame, cut: date) -> DataFrame:
    """Return one row with the test and baseline loss for each forecast that has predictions."""
    materialized_fact, scores = materialize(fact), []
    for forecast_fn in (rank_move_forecast, volume_forecast):
        result = forecast_fn(materialized_fact, cut)
        if result.loss is not None:
            scores.append((forecast_fn.__name__, result.loss, result.baseline_loss))
    schema = "forecast string, held_out_loss double, baseline_loss double"
    return fact.sparkSession.createDataFrame(scores, schema)
