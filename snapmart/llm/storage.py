"""Parquet storage for intermediate results and tables keyed by digest."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from snapmart.session import make_folder, materialize_as_parquet


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_and_reload(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, where it survives executor loss, and read it back.

    Unlike a checkpoint, the result is compressed and supports column pruning.
    """
    return materialize_as_parquet(df)


class BucketedTable:
    """A persistent table in ``folder``, bucketed and sorted by ``key`` so joins do not shuffle it.

    The bucket count is fixed and saved when the folder is first used. It defaults to the
    session's shuffle partition count. Later sessions can open the folder without a metastore.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        buckets: int | None = None,
    ) -> None:
        data_path = make_folder(spark, f"{folder}/rows")
        layout_path = f"{folder}/layout"
        requested_buckets = lit(buckets or get_shuffle_partitions(spark)).alias(
            "buckets"
        )
        spark.range(1, numPartitions=1).select(requested_buckets).write.mode(
            "ignore"
        ).json(layout_path)
        self.spark, self.key = spark, key
        self.buckets = (
            spark.read.schema("buckets int").json(layout_path).first().buckets
        )
        self.name = f"snapmart_{hashlib.sha256(f'{data_path} {self.buckets}'.encode()).hexdigest()[:32]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING parquet "
            f"OPTIONS (compression 'zstd') "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS "
            "LOCATION {rows}",
            rows=data_path,
        )

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append_missing(self, df: DataFrame) -> None:
        """Idempotently append rows whose key is not in the table. ``df`` must be unique by key.

        New rows are found with a per-bucket sort-merge anti-join and add one file to each bucket.
        """
        if self.buckets != get_shuffle_partitions(self.spark):
            df = df.repartition(self.buckets, self.key)
        existing_df = self.read()
        missing_df = df.join(existing_df.hint("merge"), self.key, "left_anti")
        missing_df.select(*existing_df.columns).write.insertInto(self.name)
