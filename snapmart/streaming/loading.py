"""Streaming ingestion into the raw table and incremental refresh of the stored models."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snapmart.ingest.files import load_lines
from snapmart.ingest.raw import append_snapshots, get_active_snapshots
from snapmart.plans.merge import merge_all
from snapmart.plans.refresh import publish_summary
from snapmart.session import run_concurrently
from snapmart.sources.landing import stream_lines
from snapmart.streaming.batches import Batch, Sink
from snapmart.tables import RAW, REJECTED_FILES


def stream_ingest(
    landing_dir: str, sink: Sink, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append each landing file to the raw table once, recording invalid files without failing."""
    lines = stream_lines(sink.warehouse.spark, landing_dir, files_per_batch)

    def load_batch(batch: Batch) -> None:
        load_lines(batch.warehouse, batch.rows, batch.load_id, landing_dir)

    return sink.start(lines, load_batch, appends_to=[RAW, REJECTED_FILES])


def refresh_with(batch: Batch) -> None:
    """Append a batch of snapshots to the raw table and merge it into all models."""
    run_concurrently(
        batch.warehouse.spark,
        lambda: merge_all(
            batch.warehouse, get_active_snapshots(batch.warehouse, batch.rows)
        ),
        lambda: append_snapshots(batch.warehouse, batch.rows, batch.load_id),
    )


def incremental_refresh(snapshots: DataFrame, sink: Sink) -> StreamingQuery:
    """Stream snapshots into the raw table and keep all models consistent with a full rebuild."""
    publish_summary(sink.warehouse)
    return sink.start(snapshots, refresh_with, appends_to=[RAW])
