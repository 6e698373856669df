"""Input table readers. Each table is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from snapmart.schemas import SNAPSHOT_SCHEMA

INPUT_SCHEMAS = {
    "coin_snapshots": SNAPSHOT_SCHEMA,
    "feed_responses": (
        "response_id bigint, run_id bigint, watchlist_id bigint, page int, per_page int, "
        "received_at timestamp, http_status int, body string"
    ),
    "landing_files": "file_name string, landed_at timestamp, body string",
    "watchlists": "watchlist_id bigint, coin_ids string",
    "tracked_coins": "coin_id string",
    "report_requests": (
        "request_id bigint, requested_at timestamp, watchlist_id bigint, coin_id string, "
        "selected_date date"
    ),
    "model_replies": (
        "reply_id bigint, watchlist_id bigint, snapshot_date date, model string, "
        "received_at timestamp, http_status int, body string"
    ),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collected snapshots: the nine raw columns and ``loaded_at``."""
    return read_input(spark, data_dir, "coin_snapshots")
