"""The archive of historical summaries, partitioned by edition (as-of date)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapmart.models.editions import EDITION_COLUMNS, build_summary_editions
from snapmart.sources.warehouse import Warehouse
from snapmart.tables import SUMMARY_ARCHIVE


def backfill_summaries(warehouse: Warehouse, snapshots: DataFrame) -> int:
    """Overwrite the archive with all editions built from the snapshots, and return the row count.

    No other table is written, and an interrupted run is safe to retry.
    """
    return warehouse.replace_table(SUMMARY_ARCHIVE, build_summary_editions(snapshots))


def read_editions(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Read all archived editions, or only the partition for ``as_of`` if given."""
    editions = warehouse.read(SUMMARY_ARCHIVE).select(*EDITION_COLUMNS)
    return editions if as_of is None else editions.filter(col("as_of_date") == as_of)
