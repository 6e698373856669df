"""Entry points that run ingest jobs and their individual steps on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from snapmart.ingest import feed, files, raw, watchlists
from snapmart.operators.joins import lookup_join
from snapmart.schemas import RAW_COLUMNS
from snapmart.session import create_scratch_folder
from snapmart.sources.inputs import read_input, read_snapshots
from snapmart.sources.recorded_feed import replay_feed
from snapmart.sources.replay import restore_files
from snapmart.sources.warehouse import LOAD_ID, Warehouse
from snapmart.tables import RAW, RAW_COMPACTED, REJECTED_LINES


def _read_raw_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(RAW).select(*RAW_COLUMNS, "snapshot_date")


def market_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every page of every watchlist by replaying the recorded feed responses."""
    requests = watchlists.build_page_requests(
        read_input(spark, data_dir, "watchlists"), "replay"
    )
    responses = replay_feed(requests, read_input(spark, data_dir, "feed_responses"))
    return responses.drop("response_id", "run_id")


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded feed responses into a new raw table, and read it back."""
    warehouse = Warehouse.scratch(spark)
    feed.ingest_responses(warehouse, read_input(spark, data_dir, "feed_responses"))
    return _read_raw_table(warehouse)


def feed_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every feed response, quarantine the rejected runs, and return the audit."""
    responses = read_input(spark, data_dir, "feed_responses")
    audit = feed.audit_responses(responses)
    feed.quarantine_responses(Warehouse.scratch(spark), responses, audit)
    return audit


def feed_missing_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins missing from successful runs of their watchlist."""
    return feed.find_missing_coins(
        read_input(spark, data_dir, "feed_responses"),
        read_input(spark, data_dir, "watchlists"),
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed run counts, with failures broken down by reason."""
    return feed.feed_health(read_input(spark, data_dir, "feed_responses"))


def ndjson_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the landing folder, load its valid files into a new raw table, and read it back."""
    warehouse = Warehouse.scratch(spark)
    folder = create_scratch_folder(spark, "landing")
    restore_files(read_input(spark, data_dir, "landing_files"), folder)
    files.ndjson_load(warehouse, folder)
    return _read_raw_table(warehouse)


def ndjson_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid lines of the landing files, and read them back."""
    warehouse = Warehouse.scratch(spark)
    files.quarantine_lines(warehouse, read_input(spark, data_dir, "landing_files"))
    return warehouse.read(REJECTED_LINES).drop(LOAD_ID)


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the snapshots, write them partitioned by date, and read them back."""
    warehouse = Warehouse.scratch(spark)
    raw.compact_snapshots(warehouse, read_snapshots(spark, data_dir))
    return warehouse.read(RAW_COMPACTED)


def tracked_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots of coins on the default watchlist."""
    snapshots = read_snapshots(spark, data_dir).select(*RAW_COLUMNS)
    return watchlists.filter_by_watchlist(
        snapshots, read_input(spark, data_dir, "tracked_coins")
    )


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots of coins on any configured watchlist."""
    members = watchlists.explode_members(read_input(spark, data_dir, "watchlists"))
    return watchlists.filter_by_watchlist(
        read_snapshots(spark, data_dir).select(*RAW_COLUMNS), members
    )


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid feed page into one row per coin, with the feed's field names."""
    return feed.parse_valid_records(
        read_input(spark, data_dir, "feed_responses"), "response_id", "run_id"
    )


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every valid feed page, with the raw table's column names."""
    return feed.normalize_records(
        parse_payloads(spark, data_dir), "response_id", "run_id"
    )


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every valid feed page, with ``fetched_at`` set to the run's end time."""
    pages_by_run = read_input(spark, data_dir, "feed_responses").groupBy("run_id")
    runs = pages_by_run.agg(F.max("received_at").alias("run_stamp"))
    rows = lookup_join(normalize_records(spark, data_dir), runs, ["run_id"])
    return raw.with_batch_timestamp(rows, col("run_stamp")).drop("run_stamp")


def append_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all collected snapshots to a new raw table, and read it back."""
    warehouse = Warehouse.scratch(spark)
    raw.append_snapshots(warehouse, read_snapshots(spark, data_dir))
    return _read_raw_table(warehouse)
