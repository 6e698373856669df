"""Micro-batch processing for Structured Streaming using foreachBatch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snapmart.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class Batch:
    """A single micro-batch. Its ``load_id`` is unchanged when it is replayed after a restart."""

    warehouse: Warehouse
    rows: DataFrame
    load_id: str


@dataclass(frozen=True)
class Sink:
    """The target warehouse, checkpoint location and trigger interval of a streaming query.

    Without an ``interval`` (e.g. '1 minute'), the query processes all available data and stops.
    Every ``settle_every`` batches, date partitions with at least that many loads are compacted.
    """

    warehouse: Warehouse
    checkpoint: str
    interval: str | None = None
    settle_every: int = 100

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[Batch], object],
        mode: str = "append",
        appends_to: Sequence[Table] = (),
    ) -> StreamingQuery:
        """Start or resume a query that calls ``batch_handler`` on each batch of ``stream_df``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            # The query ID is stored in the checkpoint, so a new checkpoint never reuses a load ID.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            warehouse = self.warehouse.using(spark)
            batch_handler(Batch(warehouse, batch_df, f"stream-{query_id}-{batch_id}"))
            if (batch_id + 1) % self.settle_every == 0:
                for table in appends_to:
                    warehouse.settle(table, min_loads=self.settle_every)

        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()
