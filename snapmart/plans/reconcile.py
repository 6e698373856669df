"""Read-only reconciliation of the stored models against a full rebuild."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from snapmart.models import star
from snapmart.models.history import dim_coin_history
from snapmart.session import materialize
from snapmart.sources.warehouse import Table, Warehouse
from snapmart.tables import DIM_COIN, DIM_COIN_HISTORY, DIM_DATE, FCT_PRICES


def diff_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the rows whose counts differ, with expected minus actual count as ``balance``.

    Only the columns of ``expected`` are compared. Null equals null, and NaN equals NaN.
    """
    combined = expected.withColumn("balance", lit(1)).unionByName(
        actual.select(*expected.columns, lit(-1).alias("balance"))
    )
    balances = combined.groupBy(*expected.columns).agg(
        F.sum("balance").alias("balance")
    )
    return balances.filter(col("balance") != 0)


def stale_models(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Count the rows that a rebuild from ``snapshots`` would add and remove, per model and date.

    An empty result means all models are up to date. History rows are dated by ``valid_from``;
    coin dimension rows have a null date.
    """

    def count_mismatches(
        table: Table, expected: DataFrame, date_expr: Column
    ) -> DataFrame:
        balance = col("balance")
        name = lit(table.name).alias("relation_name")
        return (
            diff_rows(expected, warehouse.read(table))
            .groupBy(name, date_expr.alias("full_date"))
            .agg(
                F.sum(greatest(balance, lit(0))).alias("missing_rows"),
                F.sum(greatest(-balance, lit(0))).alias("outdated_rows"),
            )
        )

    fact = materialize(star.fct_prices(snapshots))
    mismatch_counts = [
        count_mismatches(
            DIM_COIN, star.dim_coin_latest(snapshots), lit(None).cast("date")
        ),
        count_mismatches(DIM_DATE, star.dim_date(snapshots), col("full_date")),
        count_mismatches(FCT_PRICES, fact, col("full_date")),
        count_mismatches(DIM_COIN_HISTORY, dim_coin_history(fact), col("valid_from")),
    ]
    return reduce(DataFrame.unionByName, mismatch_counts)
