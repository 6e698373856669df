"""Tests for loading and compacting the raw table. All feed pages and files are synthetic."""

import json

from pyspark.sql.functions import lit

from snapmart.ingest.files import split_lines
from snapmart.ingest.raw import append_snapshots
from snapmart.plans.upkeep import load_and_compact
from snapmart.schemas import SNAPSHOT_SCHEMA
from snapmart.sources.inputs import INPUT_SCHEMAS
from snapmart.tables import LOADED_SOURCES, RAW, REJECTED_FILES, REJECTED_RESPONSES
from tests.compare import assert_same_rows, collect_column
from tests.faults import stopping_after_write_to, unreadable_rows
from tests.market import MAR_01, MAR_02, at, create_df, quote


def run(spark, run_id: int, received_at: str):
    page = (
        run_id,
        run_id,
        1,
        1,
        100,
        at(received_at),
        200,
        '[{"id": "fed"}, {"id": "fed"}]',
    )
    return create_df(spark, [page], INPUT_SCHEMAS["feed_responses"])


def file(spark, file_name: str, *days):
    lines = (
        json.dumps({"coin_id": "landed", "fetched_at": day and f"{day}T12Z"})
        for day in days
    )
    return split_lines(
        create_df(
            spark, [(file_name, "\n".join(lines))], "file_name string, body string"
        )
    )


def pieces(warehouse):
    return warehouse.read(RAW).groupBy("source", "snapshot_date").count()


def test_compaction_keeps_one_file_per_day_and_loads_are_deduplicated_by_name(
    spark, warehouse
):
    load_and_compact(
        warehouse, run(spark, 1, "03-01 10:00"), file(spark, "a", MAR_02, None)
    )
    files_before = set(warehouse.read(RAW).inputFiles())

    # Replay the run with a new timestamp, reuse a file name with new content, and add a new file.
    lines_df = file(spark, "a", MAR_01).union(file(spark, "b", MAR_02))
    report = load_and_compact(warehouse, run(spark, 1, "03-03 10:00"), lines_df)

    assert (report.feed.rows_loaded, report.files.rows_loaded, report.folded) == (
        0,
        1,
        1,
    )
    assert not report.feed.refused_all
    files_after = set(warehouse.read(RAW).inputFiles())
    assert len(files_after) == len(files_before) == 3
    assert [str(MAR_02) in path for path in files_after - files_before] == [True]
    assert_same_rows(
        pieces(warehouse),
        [("run:1", MAR_01, 2), ("a", MAR_02, 1), ("a", None, 1), ("b", MAR_02, 1)],
    )


def test_already_loaded_runs_and_files_are_not_reparsed(spark, warehouse):
    load_and_compact(warehouse, run(spark, 1, "03-01 10:00"), file(spark, "a", MAR_02))

    # All of these inputs would be rejected if parsed. Only the second run is new.
    runs_df = run(spark, 1, "03-01 10:00").union(run(spark, 2, "03-01 11:00"))
    malformed_df = runs_df.withColumn("body", lit("[{"))
    report = load_and_compact(warehouse, malformed_df, file(spark, "a", "someday"))

    assert (report.feed.good_runs, report.feed.bad_runs, report.files.rejected) == (
        1,
        1,
        0,
    )
    assert collect_column(warehouse.read(REJECTED_RESPONSES), "run_id") == [2]


def test_partially_loaded_file_completes_after_a_failure_at_each_step(spark, warehouse):
    first_day_rows = [(*quote("landed", "03-01 12:00"), "a")]
    append_snapshots(
        warehouse, create_df(spark, first_day_rows, f"{SNAPSHOT_SCHEMA}, source string")
    )
    lines_df = file(spark, "a", MAR_01, MAR_02).union(file(spark, "bad", "someday"))
    for table in (RAW, LOADED_SOURCES):
        with stopping_after_write_to(table):
            load_and_compact(warehouse, lines=lines_df)
    assert load_and_compact(warehouse, lines=lines_df).folded == 2
    assert_same_rows(pieces(warehouse), [("a", MAR_01, 1), ("a", MAR_02, 1)])
    assert collect_column(warehouse.read(REJECTED_FILES), "file_name") == ["bad"]


def test_small_loads_are_compacted_without_rewriting_a_backfill(spark, warehouse):
    append_snapshots(
        warehouse, create_df(spark, [quote("old", "03-01 08:00")] * 10_000)
    )
    backfill_files = set(warehouse.read(RAW).inputFiles())
    for run_id in (1, 2):
        assert (
            load_and_compact(warehouse, run(spark, run_id, "03-01 10:00")).folded == 1
        )
        files = set(warehouse.read(RAW).inputFiles())
        assert backfill_files < files and len(files - backfill_files) == 1
    expected = [(None, MAR_01, 10_000), ("run:1", MAR_01, 2), ("run:2", MAR_01, 2)]
    assert_same_rows(pieces(warehouse), expected)


def test_small_load_does_not_scan_backfill_rows(spark, warehouse):
    append_snapshots(warehouse, create_df(spark, [quote(None, "03-01 08:00")] * 10_000))
    lines_df = file(spark, "a", MAR_01, MAR_01, None)
    with unreadable_rows(warehouse.read(RAW).inputFiles()):
        assert (
            load_and_compact(warehouse, run(spark, 1, "03-01 10:00"), lines_df).folded
            == 3
        )
    expected = [
        (None, MAR_01, 10_000),
        ("run:1", MAR_01, 2),
        ("a", MAR_01, 2),
        ("a", None, 1),
    ]
    assert_same_rows(pieces(warehouse), expected)


def test_rejected_run_does_not_trigger_a_raw_table_scan(spark, warehouse):
    malformed_df = run(spark, 2, "03-01 11:00").withColumn("body", lit("[{"))
    assert load_and_compact(warehouse, malformed_df).folded == 0
    load_and_compact(warehouse, run(spark, 1, "03-01 10:00"))
    with unreadable_rows(warehouse.read(RAW).inputFiles()):
        report = load_and_compact(
            warehouse, malformed_df.union(run(spark, 3, "03-02 10:00"))
        )
    assert (report.feed.good_runs, report.feed.bad_runs, report.folded) == (1, 1, 1)
    assert_same_rows(pieces(warehouse), [("run:1", MAR_01, 2), ("run:3", MAR_02, 2)])
