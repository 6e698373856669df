"""Ingest newline-delimited JSON into the raw table. A file loads only if all of its lines are valid."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    split,
    struct,
    when,
)

from snapmart.functions.dates import parse_iso_timestamp, with_snapshot_date
from snapmart.functions.strict_json import is_json, starts_with_bracket, parse_object
from snapmart.ingest.raw import (
    SOURCE_PARTITION_KEY,
    LoadReport,
    append_snapshots,
    filter_unloaded_partitions,
    filter_unrecorded_sources,
)
from snapmart.operators.joins import broadcast_if_small, lookup_join
from snapmart.schemas import COIN_SCHEMA, MEASURE_SCHEMA, RAW_COLUMNS
from snapmart.session import (
    materialize_as_parquet,
    materialize_with_metric,
    run_concurrently,
)
from snapmart.sources.landing import list_hidden_files, read_lines
from snapmart.sources.warehouse import LOAD_ID, Warehouse, new_load_id
from snapmart.tables import REJECTED_FILES, REJECTED_LINES

log = logging.getLogger(__name__)

_LINE_SCHEMA = f"{COIN_SCHEMA}, {MEASURE_SCHEMA}, fetched_at string"


def split_lines(files: DataFrame) -> DataFrame:
    """Split each ``body`` into one row per line, numbered from 1, with line endings removed."""
    # Strip the byte order mark, as Spark's line reader does, so both find the same invalid lines.
    text = regexp_replace("body", r"\A\uFEFF", "")
    lines = files.select(
        "file_name", posexplode(split(text, "\n")).alias("index", "line")
    )
    return lines.select(
        "file_name",
        (col("index") + 1).cast("long").alias("line_no"),
        regexp_replace("line", r"\r\z", "").alias("line_text"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line_text`` into the raw columns; ``reason`` is null for valid lines."""
    record, text = col("record"), col("line_text")
    non_blank = lines.filter(text.rlike(r"(?U)\S"))
    parsed = non_blank.withColumn("record", parse_object(text, _LINE_SCHEMA))
    typed_columns = {name: record[name] for name in RAW_COLUMNS}
    typed_columns["fetched_at"] = parse_iso_timestamp(record["fetched_at"])
    is_valid = record.isNotNull() & (
        record["fetched_at"].isNull() | isnotnull("fetched_at")
    )
    failure_reason = when(
        starts_with_bracket(text, "{") & is_json(text), "bad_value"
    ).otherwise("not_object")
    return (
        parsed.withColumns(typed_columns)
        .withColumn("reason", when(~is_valid, failure_reason))
        .drop("record")
    )


def _with_hidden_files(
    warehouse: Warehouse, rejected_files: DataFrame, folder: str, load_id: str
) -> DataFrame:
    """Add the folder's hidden files to ``rejected_files``, except those reported by another load."""
    file_names = list_hidden_files(warehouse.spark, folder)
    if not file_names:
        return rejected_files
    hidden_files = warehouse.spark.tvf.explode(lit(file_names)).toDF("file_name")
    reported = warehouse.read(REJECTED_FILES).filter(col(LOAD_ID) != load_id)
    unreported = hidden_files.join(reported, "file_name", "left_anti").withColumn(
        "reason", lit("hidden_name")
    )
    return rejected_files.unionByName(unreported, allowMissingColumns=True)


def _filter_new_file_rows(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    dated_rows = with_snapshot_date(rows)
    partitions, date_rows = materialize_with_metric(
        dated_rows.select(*SOURCE_PARTITION_KEY).distinct(),
        collect_set(struct("snapshot_date")),
    )
    new_partitions = filter_unloaded_partitions(
        warehouse, partitions, (day for (day,) in date_rows)
    )
    return lookup_join(
        dated_rows,
        broadcast_if_small(new_partitions),
        SOURCE_PARTITION_KEY,
        "left_semi",
    )


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    load_id: str | None = None,
    folder: str | None = None,
    skip_known: bool = False,
) -> LoadReport:
    """Append the lines of fully valid files to the raw table and record the other files as rejected.

    A name starting with '_' or '.' marks an incomplete file, which Spark does not read.
    Such files in the source ``folder`` are also recorded as rejected, and load once renamed.
    With ``skip_known``, a file already loaded under the same name is skipped, and a rejection
    identical to an earlier one is not recorded again.
    """
    if skip_known and load_id:
        raise ValueError(
            "A repeated load id would replace the very rows that are skipped."
        )
    load_id = load_id or new_load_id()
    if skip_known:
        lines = filter_unrecorded_sources(warehouse, lines, col("file_name"))
    validated = materialize_as_parquet(validate_lines(lines).drop("line_text"))
    invalid_lines = validated.filter(isnotnull("reason"))
    invalid_files = broadcast_if_small(
        invalid_lines.groupBy("file_name").agg(count("*").alias("bad_lines"))
    )
    valid_file_lines = lookup_join(validated, invalid_files, ["file_name"], "left_anti")
    rows = valid_file_lines.withColumnRenamed("file_name", "source")
    rejected_files = invalid_files.withColumn("reason", lit("bad_lines"))
    if skip_known:
        rows = _filter_new_file_rows(warehouse, rows)
        rejected_files = rejected_files.join(
            warehouse.read(REJECTED_FILES), rejected_files.columns, "left_anti"
        )
    if folder:
        rejected_files = _with_hidden_files(warehouse, rejected_files, folder, load_id)
    loaded_count, rejected_count = run_concurrently(
        warehouse.spark,
        lambda: append_snapshots(warehouse, rows, load_id),
        lambda: warehouse.append(REJECTED_FILES, rejected_files, load_id),
    )
    log.info(
        "%s: loaded %d rows, named %d files in rejected_files",
        load_id,
        loaded_count,
        rejected_count,
    )
    return LoadReport(load_id, loaded_count, rejected_count)


def ndjson_load(
    warehouse: Warehouse, folder: str, load_id: str | None = None
) -> LoadReport:
    """Load all files in a landing folder. Pass a ``load_id`` to make retries idempotent."""
    return load_lines(warehouse, read_lines(warehouse.spark, folder), load_id, folder)


def bad_lines(files: DataFrame) -> DataFrame:
    """Return the lines that cause their file to be rejected, with line number and reason."""
    validated = validate_lines(split_lines(files))
    # Explode blocks predicate pushdown, which would repeat the parse for each term of the filter.
    reason = explode(array("reason")).alias("reason")
    return validated.select("file_name", "line_no", reason, "line_text").dropna(
        subset=["reason"]
    )


def quarantine_lines(
    warehouse: Warehouse, files: DataFrame, load_id: str | None = None
) -> int:
    """Quarantine the invalid lines of ``files`` for repair and return the row count."""
    return warehouse.append(REJECTED_LINES, bad_lines(files), load_id)
