"""Incremental loading and small-file compaction for the raw table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from snapmart.ingest.feed import FeedReport, ingest_responses
from snapmart.ingest.files import load_lines
from snapmart.ingest.raw import LoadReport, mark_sources_loaded
from snapmart.models.star import FACT_COLUMNS
from snapmart.operators.joins import lookup_join
from snapmart.plans.merge import FACT_KEY
from snapmart.sources.warehouse import Warehouse
from snapmart.tables import FCT_PRICES, RAW

# A load with this many rows for a single day is large enough to keep in its own file.
BULK_ROWS = 10_000


@dataclass(frozen=True)
class MaintenanceReport:
    """Load reports for the feed and files, if provided, and the number of partitions compacted."""

    feed: FeedReport | None
    files: LoadReport | None
    folded: int


def load_and_compact(
    warehouse: Warehouse,
    responses: DataFrame | None = None,
    lines: DataFrame | None = None,
    folder: str | None = None,
) -> MaintenanceReport:
    """Append new feed runs and files, then compact each day that received rows.

    ``lines`` holds the lines of landed files, read from ``folder`` if given. Runs are tracked by
    id and files by name, even across compactions, so resubmitted ones are neither parsed nor
    appended. All rows are kept, including duplicates, and days without new rows are not
    rewritten. If interrupted at any step, rerunning the same call completes the work.

    Each day is compacted into one partition, or two if a single large load, such as a backfill,
    holds most of its rows. This avoids rewriting the large load for every small append.
    """
    feed_report = file_report = None
    if responses is not None:
        feed_report = ingest_responses(warehouse, responses)
    if lines is not None:
        file_report = load_lines(warehouse, lines, folder=folder, skip_known=True)
    mark_sources_loaded(warehouse)
    return MaintenanceReport(
        feed_report, file_report, warehouse.settle(RAW, bulk_rows=BULK_ROWS)
    )


def fact_with_raw_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return stored fact rows with a non-null date, plus a ``raw_rows`` count per coin and day."""
    dated = warehouse.read(RAW).filter(isnotnull("snapshot_date"))
    counts = dated.groupBy("coin_id", col("snapshot_date").alias("full_date")).agg(
        count("*").alias("raw_rows")
    )
    return lookup_join(
        warehouse.read(FCT_PRICES).select(*FACT_COLUMNS), counts, FACT_KEY, "inner"
    )
