"""Read, load and compact the append-only raw table."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, isnotnull, lit

from snapmart.functions.columns import null_safe_isin
from snapmart.functions.dates import with_snapshot_date
from snapmart.operators.joins import lookup_join, without
from snapmart.schemas import RAW_COLUMNS
from snapmart.sources.warehouse import Warehouse
from snapmart.tables import LOADED_SOURCES, RAW, RAW_COMPACTED, WITHDRAWN_QUOTES

QUOTE_KEY = ("coin_id", "fetched_at", "price_usd")
# Rows from one run or file with the same date share a partition, so they are written atomically.
SOURCE_PARTITION_KEY = ("source", "snapshot_date")


@dataclass(frozen=True)
class LoadReport:
    """The result of one load. Rejected input is recorded under the same ``load_id``."""

    load_id: str
    rows_loaded: int
    rejected: int

    @property
    def refused_all(self) -> bool:
        """Whether some input was rejected and no rows were loaded."""
        return self.rejected > 0 and self.rows_loaded == 0


def with_batch_timestamp(
    rows: DataFrame, fetched_at: Column | datetime | None = None
) -> DataFrame:
    """Set ``fetched_at`` on all rows of a batch, defaulting to the current time, evaluated once."""
    batch_ts = datetime.now(timezone.utc) if fetched_at is None else fetched_at
    return rows.withColumn("fetched_at", lit(batch_ts))


def append_snapshots(
    warehouse: Warehouse, rows: DataFrame, load_id: str | None = None
) -> int:
    """Append rows with the nine raw columns to the raw table and return the row count.

    The optional ``source`` and ``loaded_at`` columns default to null and the current timestamp.
    """
    defaults = {"loaded_at": current_timestamp(), "source": lit(None).cast("string")}
    missing_columns = {
        name: value for name, value in defaults.items() if name not in rows.columns
    }
    with_defaults = rows.withColumns(missing_columns).select(*RAW_COLUMNS, *defaults)
    return warehouse.append(RAW, with_snapshot_date(with_defaults), load_id)


def filter_unrecorded_sources(
    warehouse: Warehouse, incoming: DataFrame, source: Column
) -> DataFrame:
    """Return the pages or lines whose ``source`` is not recorded as loaded, without parsing them."""
    if not warehouse.was_written(LOADED_SOURCES):
        return incoming
    loaded_sources = warehouse.read(LOADED_SOURCES).toDF("_source")
    return without(
        incoming.withColumn("_source", source), loaded_sources, ["_source"]
    ).drop("_source")


def filter_unloaded_partitions(
    warehouse: Warehouse, partitions: DataFrame, dates: Iterable[date | None]
) -> DataFrame:
    """Return the ``partitions``, each a ``source`` and one of ``dates``, not yet in the raw table.

    Sources that pass :func:`filter_unrecorded_sources` still need this check, since a job may
    have been interrupted after writing some or all of their rows.
    """
    if not warehouse.was_written(RAW):
        return partitions
    existing = warehouse.read(RAW).filter(
        null_safe_isin("snapshot_date", dates) & isnotnull("source")
    )
    return lookup_join(
        partitions,
        existing.select(*SOURCE_PARTITION_KEY).distinct(),
        SOURCE_PARTITION_KEY,
        "left_anti",
    )


def mark_sources_loaded(warehouse: Warehouse) -> None:
    """Record the runs and files ingested since the last compaction as fully loaded."""
    # Unlike dropna, this filter is pushed down to the Parquet reader, which then skips backfill files.
    sources = (
        warehouse.read_unsettled(RAW)
        .filter(isnotnull("source"))
        .select("source")
        .distinct()
    )
    warehouse.upsert(LOADED_SOURCES, sources, ["source"])


def get_active_snapshots(
    warehouse: Warehouse, snapshots: DataFrame | None = None
) -> DataFrame:
    """Return ``snapshots`` (by default the raw table), excluding withdrawn quotes."""
    rows = warehouse.read(RAW) if snapshots is None else snapshots
    if not warehouse.was_written(WITHDRAWN_QUOTES):
        return rows
    return without(rows, warehouse.read(WITHDRAWN_QUOTES), QUOTE_KEY)


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per distinct snapshot, with its earliest ``loaded_at`` and number of ``copies``."""
    return snapshots.groupBy(*RAW_COLUMNS).agg(
        F.min("loaded_at").alias("loaded_at"), count("*").alias("copies")
    )


def compact_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> int:
    """Write deduplicated snapshots to the compacted table and return the row count.

    Pass complete days, since each date partition is overwritten. Other partitions and the input
    are unchanged.
    """
    deduplicated = with_snapshot_date(deduplicate_snapshots(snapshots))
    return warehouse.replace_partitions(RAW_COMPACTED, deduplicated)
