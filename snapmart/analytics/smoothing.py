"""Exponential moving averages (EMA) and the relative strength index (RSI).

These are recursive, and a window function cannot reference its own output. Each coin's closes
(at most one per day) are collected into an array and processed by an Arrow UDF that is
vectorized across all coins in a batch.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    collect_list,
    inline,
    sort_array,
    struct,
)

from snapmart.analytics.prices import closes

RSI_DAYS = 14


def _exponential_moving_average(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, alpha: float
) -> np.ndarray:
    """Compute the EMA of each series in a flattened array, seeding each with its first value."""
    result = values.copy()
    for step in range(1, lengths.max(initial=0)):
        indices = starts[lengths > step] + step
        result[indices] = result[indices - 1] + alpha * (
            values[indices] - result[indices - 1]
        )
    return result


def _compute_indicators(series: pa.Array) -> pa.Array:
    prices = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    starts = offsets[:-1]
    deltas = np.diff(prices, prepend=0.0)
    deltas[starts] = 0.0
    avg_gain = _exponential_moving_average(
        np.maximum(deltas, 0.0), starts + 1, lengths - 1, 1 / RSI_DAYS
    )
    avg_loss = _exponential_moving_average(
        np.maximum(-deltas, 0.0), starts + 1, lengths - 1, 1 / RSI_DAYS
    )
    is_flat = avg_gain + avg_loss == 0
    columns = {
        "ema_12": _exponential_moving_average(prices, starts, lengths, 2 / (12 + 1)),
        "ema_26": _exponential_moving_average(prices, starts, lengths, 2 / (26 + 1)),
        "rsi_14": pa.array(
            100 * avg_gain / np.where(is_flat, 1.0, avg_gain + avg_loss), mask=is_flat
        ),
    }
    indicators = pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), indicators)


def compute_trend_indicators(fact: DataFrame) -> DataFrame:
    """Compute the 12- and 26-day EMAs and the 14-day RSI at every close."""
    return_type = "array<struct<ema_12 double, ema_26 double, rsi_14 double>>"
    indicators_udf = arrow_udf(_compute_indicators, return_type)
    sorted_closes = sort_array(collect_list(struct("full_date", "close_price")))
    series = closes(fact).groupBy("coin_id").agg(sorted_closes.alias("closes"))
    smoothed = series.withColumn("smoothed", indicators_udf("closes.close_price"))
    exploded = smoothed.select("coin_id", inline(arrays_zip("closes", "smoothed")))
    return exploded.select("coin_id", "closes.full_date", "smoothed.*")
