"""Symbol collision detection and entity resolution for coin ids."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    nullif,
    struct,
    translate,
    trim,
)

from snapmart.functions.numbers import nan_to_null
from snapmart.models.star import drop_null_coin_ids, latest_snapshots
from snapmart.operators.components import connected_components
from snapmart.operators.joins import salted_lookup_join
from snapmart.schemas import LABEL_COLUMNS
from snapmart.session import materialize


def symbol_collisions(snapshots: DataFrame) -> DataFrame:
    """Find tickers shared by the latest snapshots of multiple coins.

    The coin with the largest market cap is reported as the one users most likely mean.
    """
    ticker = translate(trim("symbol"), ascii_uppercase, ascii_lowercase)
    coins = latest_snapshots(drop_null_coin_ids(snapshots)).withColumn("ticker", ticker)
    cap = nan_to_null("market_cap")
    largest_first = struct(cap.isNull(), -cap, "coin_id")
    return (
        coins.filter(col("ticker") != "")
        .groupBy("ticker")
        .agg(
            count("*").alias("coin_count"),
            min_by("coin_id", largest_first).alias("leading_coin_id"),
            min_by("market_cap", largest_first).alias("leading_market_cap"),
        )
        .filter(col("coin_count") > 1)
    )


def coin_identity_groups(snapshots: DataFrame) -> DataFrame:
    """Group coin ids that ever shared a name and symbol, including transitive matches."""
    labels = snapshots.withColumns(
        {name: nullif(name, lit("")) for name in LABEL_COLUMNS}
    )
    groups = materialize(connected_components(labels, "coin_id", LABEL_COLUMNS))
    sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))
    return salted_lookup_join(groups, sizes, ["group_id"])
