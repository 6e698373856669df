"""Ingest feed responses into the raw table. A run loads only if all of its pages are valid."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from snapmart.functions.columns import ColumnOrName
from snapmart.functions.dates import utc_day
from snapmart.functions.strict_json import is_json, starts_with_bracket, parse_objects
from snapmart.ingest.raw import (
    LoadReport,
    append_snapshots,
    filter_unloaded_partitions,
    filter_unrecorded_sources,
    with_batch_timestamp,
)
from snapmart.ingest.watchlists import explode_members
from snapmart.operators.joins import broadcast_if_small, lookup_join
from snapmart.schemas import FEED_KEYS, FEED_RECORD_SCHEMA
from snapmart.session import materialize, materialize_with_metric, run_concurrently
from snapmart.sources.warehouse import Warehouse, new_load_id
from snapmart.tables import REJECTED_RESPONSES

log = logging.getLogger(__name__)

# Values of the verdict column other than 'ok', in evaluation order.
FAILURE_REASONS = ("no_response", "http_error", "not_json", "not_array", "bad_record")


@dataclass(frozen=True)
class FeedReport(LoadReport):
    """The result of a feed load. Run counts include runs seen in earlier loads."""

    good_runs: int
    bad_runs: int

    @property
    def refused_all(self) -> bool:
        """Whether the input had at least one run and all runs were rejected."""
        return self.bad_runs > 0 and self.good_runs == 0


def _explode_records(
    pages: DataFrame, records: ColumnOrName, keep_cols: Sequence[str]
) -> DataFrame:
    exploded = pages.select(*keep_cols, explode(records).alias("record"))
    return exploded.select(
        *keep_cols, *(col("record")[key].alias(key) for key in FEED_KEYS.values())
    )


def parse_payloads(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse each body into one row per coin, with the feed's field names. An invalid body fails the job."""
    parse_error = raise_error(
        concat_ws(": ", lit("Not an array of feed records"), body_col)
    )
    records = coalesce(parse_objects(body_col, FEED_RECORD_SCHEMA), parse_error)
    return _explode_records(
        pages, records, [name for name in pages.columns if name != body_col]
    )


def _parse_records_or_null() -> Column:
    return when(col("http_status") < 400, parse_objects("body", FEED_RECORD_SCHEMA))


def parse_valid_records(responses: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse like :func:`parse_payloads`, but skip invalid responses and pass through only ``keep_cols``."""
    return _explode_records(responses, _parse_records_or_null(), keep_cols)


def normalize_records(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, then the feed fields renamed to raw column names. No rows are dropped."""
    return records.select(
        *keep_cols, *(col(key).alias(name) for name, key in FEED_KEYS.items())
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``verdict`` and, if that is 'ok', its parsed ``records``.

    Valid bodies are parsed once; only invalid ones are parsed again, to classify the failure.
    """
    status = col("http_status")
    verdict = (
        when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(isnotnull("records"), "ok")
        .when(~is_json("body"), "not_json")
        .when(~starts_with_bracket("body", "["), "not_array")
        .otherwise("bad_record")
    )
    return responses.withColumn("records", _parse_records_or_null()).withColumn(
        "verdict", verdict
    )


def summarize_runs(validated: DataFrame) -> DataFrame:
    """Return, per run, whether all pages are valid (``run_loads``) and the latest page timestamp."""
    return validated.groupBy("run_id").agg(
        bool_and(col("verdict") == "ok").alias("run_loads"),
        F.max("received_at").alias("run_stamp"),
    )


def _run_source() -> Column:
    return concat(lit("run:"), col("run_id").cast("string"))


def build_raw_rows(validated: DataFrame, runs: DataFrame) -> DataFrame:
    """Build raw rows for the valid ``runs``, adding each run's timestamp and ``source``."""
    pages = lookup_join(
        validated.select("run_id", "records"),
        runs.filter("run_loads"),
        ["run_id"],
        "inner",
    )
    run_cols = ("run_id", "run_stamp")
    rows = normalize_records(_explode_records(pages, "records", run_cols), *run_cols)
    timestamped = with_batch_timestamp(rows, col("run_stamp"))
    return timestamped.withColumn("source", _run_source()).drop(*run_cols)


def _filter_new_runs(warehouse: Warehouse, runs: DataFrame, dates: list) -> DataFrame:
    key_columns = {"source": _run_source(), "snapshot_date": utc_day("run_stamp")}
    return filter_unloaded_partitions(
        warehouse, runs.withColumns(key_columns), dates
    ).drop(*key_columns)


def quarantine_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    audit: DataFrame,
    load_id: str | None = None,
) -> int:
    """Quarantine the responses of rejected runs with body and verdict; return the number of new rows."""
    verdicts = broadcast_if_small(
        audit.filter(~col("run_loads")).select("response_id", "verdict")
    )
    # Materialize here, or Spark runs the anti join first and shuffles every response body.
    rejected = materialize(responses.join(verdicts, "response_id"))
    already_quarantined = warehouse.read(REJECTED_RESPONSES)
    newly_rejected = rejected.join(
        already_quarantined, ["response_id", "received_at"], "left_anti"
    )
    return warehouse.append(REJECTED_RESPONSES, newly_rejected, load_id)


def ingest_responses(warehouse: Warehouse, responses: DataFrame) -> FeedReport:
    """Append valid runs to the raw table and quarantine the responses of invalid runs.

    Runs already in the table are skipped, so the job is safe to rerun after any interruption.
    Runs recorded as loaded count as valid without being parsed again.
    """
    load_id = new_load_id()
    unrecorded = filter_unrecorded_sources(warehouse, responses, _run_source())
    validated = materialize(validate_responses(unrecorded).drop("body"))
    is_valid_run = col("run_loads")
    valid_run_dates = collect_set(when(is_valid_run, utc_day("run_stamp")))
    runs, (dates, good_runs, bad_runs) = materialize_with_metric(
        summarize_runs(validated),
        struct(valid_run_dates, count_if(is_valid_run), count_if(~is_valid_run)),
    )
    if unrecorded is not responses:
        good_runs = responses.select("run_id").distinct().count() - bad_runs
    rows = build_raw_rows(validated, _filter_new_runs(warehouse, runs, dates))
    audit = lookup_join(validated, runs, ["run_id"])
    loaded_count, rejected_count = run_concurrently(
        warehouse.spark,
        lambda: append_snapshots(warehouse, rows, load_id),
        lambda: quarantine_responses(warehouse, responses, audit, load_id),
    )
    log.info(
        "%s: loaded %d rows, quarantined %d responses",
        load_id,
        loaded_count,
        rejected_count,
    )
    return FeedReport(load_id, loaded_count, rejected_count, good_runs, bad_runs)


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each response's verdict, its record count, and whether its entire run is valid."""
    with_counts = validate_responses(responses).withColumn(
        "record_count", array_size("records")
    )
    validated = materialize(with_counts.drop("body", "records"))
    return lookup_join(validated, summarize_runs(validated), ["run_id"]).select(
        "response_id",
        "run_id",
        "verdict",
        col("record_count").cast("long"),
        "run_loads",
    )


def feed_health(responses: DataFrame) -> DataFrame:
    """Count runs, loaded and lost rows, and failures by the UTC date on which each run ended.

    Lost rows are those on the valid pages of a rejected run. Failures are counted per page.
    """
    runs = (
        validate_responses(responses)
        .groupBy("run_id")
        .agg(
            utc_day(F.max("received_at")).alias("snapshot_date"),
            bool_and(col("verdict") == "ok").alias("run_loads"),
            F.sum(coalesce(array_size("records"), lit(0))).alias("rows"),
            *(
                count_if(col("verdict") == reason).alias(reason)
                for reason in FAILURE_REASONS
            ),
        )
    )
    is_valid_run = col("run_loads")
    row_count = col("rows")
    return runs.groupBy("snapshot_date").agg(
        count("*").alias("run_count"),
        count_if(~is_valid_run).alias("rejected_runs"),
        F.sum(when(is_valid_run, row_count).otherwise(0)).alias("rows_loaded"),
        F.sum(when(~is_valid_run, row_count).otherwise(0)).alias("rows_lost"),
        *(F.sum(reason).alias(reason) for reason in FAILURE_REASONS),
    )


def find_missing_coins(responses: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Find coins missing from successful runs of their watchlist, with the number of missed runs.

    The feed silently omits ids that it does not recognize.
    """
    validated = materialize(
        validate_responses(responses).select(
            "run_id",
            "watchlist_id",
            "received_at",
            "verdict",
            col("records.id").alias("ids"),
        )
    )
    watchlist_runs = validated.select("watchlist_id", "run_id").distinct()
    valid_runs = lookup_join(
        watchlist_runs,
        summarize_runs(validated).filter("run_loads"),
        ["run_id"],
        "inner",
    )
    expected = lookup_join(
        valid_runs, explode_members(watchlists), ["watchlist_id"], "inner"
    )
    returned = validated.select("run_id", explode("ids").alias("coin_id")).distinct()
    joined = lookup_join(
        expected, returned.withColumn("returned", lit(True)), ["run_id", "coin_id"]
    )
    coin_stats = joined.groupBy("watchlist_id", "coin_id").agg(
        count("*").alias("run_count"),
        count_if(isnull("returned")).alias("missed_runs"),
        F.max(when(col("returned"), col("run_stamp"))).alias("last_returned_at"),
    )
    return coin_stats.filter(col("missed_runs") > 0)
