"""Tests for writing, replacing and merging warehouse tables."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, raise_error

from snapmart.operators import joins
from snapmart.session import build_session, clone_session, get_shared_root
from snapmart.sources.warehouse import Table, Warehouse, estimate_shard_count
from tests.compare import assert_same_rows, final_plan
from tests.faults import stopping_after_write_to
from tests.market import MAR_01, MAR_02, MAR_03, create_df

SCHEMA = "key string, value bigint, day date"
UNPARTITIONED_TABLE = Table("plain", SCHEMA)
PARTITIONED_TABLE = Table("by_day", SCHEMA, partition_by=("day",))
SHARDED_TABLE = Table("by_key", SCHEMA, shard_by="key")
LOG_TABLE = Table("log", f"{SCHEMA}, load_id string", partition_by=("day", "load_id"))
ROWS = [("a", 1, MAR_01), (None, 2, MAR_02), ("c", 3, None)]


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same location under an unregistered namespace to simulate a new application."""
    return Warehouse(
        warehouse.spark, f"{warehouse.namespace}_again", warehouse.location
    )


def get_partition_files(warehouse: Warehouse, table: Table, day: date) -> set[str]:
    return {path for path in warehouse.read(table).inputFiles() if f"={day}/" in path}


def test_scratch_namespaces_are_stored_under_the_shared_root(warehouse):
    assert get_shared_root(warehouse.spark).removeprefix("file:") in warehouse.location


def test_build_session_reuses_the_active_session(spark):
    session = build_session(
        settings={"spark.cleaner.referenceTracking.cleanCheckpoints": "false"}
    )
    assert session.sparkContext is spark.sparkContext


def test_clone_session_does_not_modify_the_original_config(spark):
    cloned_session = clone_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert cloned_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    for session in (
        spark,
        SparkSession.getActiveSession(),
        SparkSession.builder.getOrCreate(),
    ):
        assert session.conf.get("spark.sql.session.timeZone") == "UTC"


def test_rejects_sql_injection_in_namespace(spark):
    with pytest.raises(ValueError):
        Warehouse(spark, "a`; DROP DATABASE b")


@pytest.mark.parametrize(
    "table",
    [UNPARTITIONED_TABLE, PARTITIONED_TABLE, SHARDED_TABLE],
    ids=lambda table: table.name,
)
def test_replace_table_overwrites_all_existing_rows(spark, warehouse, table):
    assert warehouse.read(table).count() == 0
    assert warehouse.replace_table(table, create_df(spark, ROWS, SCHEMA)) == 3
    assert_same_rows(warehouse.read(table), ROWS)
    assert (
        warehouse.replace_table(table, create_df(spark, [("z", 9, MAR_03)], SCHEMA))
        == 1
    )
    assert_same_rows(warehouse.read(table), [("z", 9, MAR_03)])
    assert_same_rows(reopen_warehouse(warehouse).read(table), [("z", 9, MAR_03)])


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.replace_table(PARTITIONED_TABLE, create_df(spark, ROWS, SCHEMA))
    failing_df = warehouse.read(PARTITIONED_TABLE).withColumn(
        "value", raise_error("lost").cast("long")
    )
    with pytest.raises(PySparkException):
        warehouse.replace_table(PARTITIONED_TABLE, failing_df)
    assert_same_rows(warehouse.read(PARTITIONED_TABLE), ROWS)


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    warehouse = Warehouse(spark, "appends", str(tmp_path / "it's a new folder"))
    df = create_df(spark, ROWS, SCHEMA)
    assert [
        warehouse.append(LOG_TABLE, df, load_id) for load_id in ("9:00", "9:00", None)
    ] == [3, 3, 3]
    assert_same_rows(
        reopen_warehouse(warehouse).read(LOG_TABLE).drop("load_id"), ROWS * 2
    )


def test_append_does_not_overwrite_an_externally_created_table(spark, warehouse):
    warehouse.ensure(UNPARTITIONED_TABLE)
    df = create_df(spark, ROWS, SCHEMA).withColumn("load_id", lit("theirs"))
    df.write.saveAsTable(
        warehouse.qualified(LOG_TABLE.name), partitionBy=LOG_TABLE.partition_by
    )
    with pytest.raises(ValueError, match="erase"):
        warehouse.append(LOG_TABLE, df)
    assert_same_rows(warehouse.read(LOG_TABLE), df)


def test_append_rejects_a_table_without_load_id(spark, warehouse):
    with pytest.raises(ValueError):
        warehouse.append(PARTITIONED_TABLE, create_df(spark, ROWS, SCHEMA))


@pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, SHARDED_TABLE], ids=lambda table: table.name
)
def test_upsert_replaces_rows_by_key_including_null_keys(spark, warehouse, table):
    warehouse.replace_table(table, create_df(spark, ROWS, SCHEMA))
    changes = [(None, 20, MAR_02), ("d", 4, None), ("e", 5, MAR_03)]
    for _ in range(2):
        warehouse.upsert(table, create_df(spark, changes, SCHEMA), ["key"])
        assert_same_rows(warehouse.read(table), [ROWS[0], ROWS[2], *changes])


def test_merge_can_empty_a_partition_without_rewriting_others(spark, warehouse):
    warehouse.replace_table(PARTITIONED_TABLE, create_df(spark, ROWS, SCHEMA))
    files_before = get_partition_files(warehouse, PARTITIONED_TABLE, MAR_01)
    warehouse.merge(
        PARTITIONED_TABLE,
        create_df(spark, ROWS[1:], SCHEMA),
        lambda old, new: old.exceptAll(new),
    )
    assert_same_rows(reopen_warehouse(warehouse).read(PARTITIONED_TABLE), ROWS[:1])
    assert (
        files_before
        and get_partition_files(warehouse, PARTITIONED_TABLE, MAR_01) == files_before
    )


def test_table_keeps_its_initial_shard_count(spark):
    df = spark.range(200).selectExpr(
        "string(id) AS key", "id AS value", "date(NULL) AS day"
    )
    warehouse = Warehouse.scratch(spark, shards=5)
    warehouse.replace_table(SHARDED_TABLE, df)
    reopened = reopen_warehouse(warehouse)
    doubled_df = df.withColumn("value", 2 * col("value"))
    reopened.upsert(SHARDED_TABLE, doubled_df, ["key"])
    assert reopened.shards != len(reopened.read(SHARDED_TABLE).inputFiles()) == 5
    assert_same_rows(reopened.read(SHARDED_TABLE), doubled_df)
    shard_df = reopened.read_shards(SHARDED_TABLE, df.filter("key = '7'"))
    assert shard_df.count() < 80 and shard_df.filter("key = '7'").count() == 1


def test_shard_count_grows_with_key_cardinality(spark):
    small, medium, large = (
        estimate_shard_count(spark.range(num_keys), "id")
        for num_keys in (0, 10**5, 10**7)
    )
    assert small == 1 and 5 < medium < 10 and 50 < large < 100


def test_compaction_leaves_one_partition_per_day_and_keeps_appends_idempotent(
    spark, warehouse
):
    df = create_df(spark, ROWS, SCHEMA)
    load_ids = ["9:00", "9:01", "9:02"]
    for load_id in load_ids[:2]:
        warehouse.append(LOG_TABLE, df, load_id)
    assert warehouse.settle(LOG_TABLE, min_loads=3) == 0
    assert warehouse.settle(LOG_TABLE) == 6
    reopened = reopen_warehouse(warehouse)
    assert spark.sql(f"SHOW PARTITIONS {reopened.ensure(LOG_TABLE)}").count() == 3
    files_before = get_partition_files(reopened, LOG_TABLE, MAR_02)
    assert reopened.append(LOG_TABLE, df, load_ids[0]) == 3
    reopened.append(LOG_TABLE, create_df(spark, ROWS[:1], SCHEMA), load_ids[2])
    assert reopened.settle(LOG_TABLE) == 1
    assert (
        len(reopened.read(LOG_TABLE).inputFiles()) == 3
        and get_partition_files(reopened, LOG_TABLE, MAR_02) == files_before
    )
    expected = [(*row, load_id) for row in ROWS for load_id in load_ids[:2]] + [
        (*ROWS[0], load_ids[2])
    ]
    assert_same_rows(reopened.read(LOG_TABLE), expected)


def test_interrupted_compaction_completes_on_the_next_run(spark, warehouse):
    warehouse.append(LOG_TABLE, create_df(spark, ROWS, SCHEMA), "only")
    with patch.object(Warehouse, "_drop_partition"), stopping_after_write_to(LOG_TABLE):
        warehouse.settle(LOG_TABLE)
    warehouse.settle(LOG_TABLE, min_loads=100)
    assert_same_rows(warehouse.read(LOG_TABLE), [(*row, "only") for row in ROWS])


def test_table_partitioned_only_by_load_id_compacts_into_one_partition(
    spark, warehouse
):
    table = Table("flat", LOG_TABLE.schema, partition_by=("load_id",))
    for _ in range(2):
        warehouse.append(table, create_df(spark, ROWS, SCHEMA))
        assert warehouse.settle(table) == 1
    assert len(warehouse.read(table).inputFiles()) == 1
    assert_same_rows(warehouse.read(table).drop("load_id"), ROWS * 2)


def test_bulk_load_is_compacted_once_other_same_day_loads_reach_its_size(
    spark, warehouse
):
    compacted_counts = []
    for copies in (2, 1, 1):
        warehouse.append(LOG_TABLE, create_df(spark, ROWS[:1] * copies, SCHEMA))
        compacted_counts.append(warehouse.settle(LOG_TABLE, bulk_rows=2))
    assert (
        compacted_counts == [0, 1, 2]
        and len(warehouse.read(LOG_TABLE).inputFiles()) == 1
    )
    assert_same_rows(warehouse.read(LOG_TABLE).drop("load_id"), ROWS[:1] * 4)


def test_single_load_is_read_separately_from_other_loads(spark, warehouse):
    warehouse.append(LOG_TABLE, create_df(spark, ROWS, SCHEMA), "first")
    warehouse.append(LOG_TABLE, create_df(spark, ROWS[1:] * 2, SCHEMA), "second")
    load_df = warehouse.read_load(LOG_TABLE, "second")
    other_loads_df = warehouse.read_beside(LOG_TABLE, "second")
    assert_same_rows(load_df, ROWS[1:] * 2)
    assert_same_rows(other_loads_df, ROWS)
    assert (len(load_df.inputFiles()), len(other_loads_df.inputFiles())) == (2, 3)
    warehouse.settle(LOG_TABLE, where=isnull("day"))
    assert_same_rows(warehouse.read_load(LOG_TABLE, "second"), ROWS[1:] * 2)


def test_partitions_are_listed_and_counted_without_reading_rows(spark, tmp_path):
    warehouse = Warehouse(spark, "counted", str(tmp_path / "odd [name]"))
    load_id = "9:00/a+b 1%"
    assert warehouse.read_partitions(LOG_TABLE).isEmpty()
    warehouse.append(LOG_TABLE, create_df(spark, ROWS + ROWS[1:], SCHEMA), load_id)
    expected = [(MAR_01, load_id, 1), (MAR_02, load_id, 2), (None, load_id, 2)]
    assert_same_rows(
        warehouse.read_partitions(LOG_TABLE), [row[:2] for row in expected]
    )
    counts_df = warehouse._footer_counts(LOG_TABLE)
    assert_same_rows(counts_df, expected)
    assert "PushedAggregation: [COUNT(*)]" in final_plan(counts_df)


def test_load_size_check_skips_empty_and_unregistered_partitions(spark, warehouse):
    df = create_df(spark, ROWS[:1], SCHEMA)
    warehouse.append(LOG_TABLE, df, "first")
    assert warehouse.settle(LOG_TABLE, bulk_rows=9) == 1
    # Simulate a failure between emptying a partition and dropping it from the catalog.
    empty_partition_spec = f"day = '{MAR_01}', load_id = 'first'"
    spark.sql(
        f"ALTER TABLE {warehouse.ensure(LOG_TABLE)} ADD PARTITION ({empty_partition_spec})"
    )
    reopen_warehouse(warehouse).append(LOG_TABLE, df, "elsewhere")
    assert warehouse.settle(LOG_TABLE, bulk_rows=9) == 0
    assert_same_rows(
        reopen_warehouse(warehouse).read(LOG_TABLE),
        [(*ROWS[0], "first"), (*ROWS[0], "elsewhere")],
    )


def test_only_rows_in_existing_partitions_are_compared_with_stored_rows(
    spark, warehouse
):
    warehouse.replace_table(PARTITIONED_TABLE, create_df(spark, ROWS[:2], SCHEMA))
    reducer_inputs = []

    def aggregate_max_value(df):
        reducer_inputs.append(df.select("key", "value", "day"))
        return df.groupBy("key", "day").agg(F.max("value").alias("value"))

    new_rows = [("a", 5, MAR_01), ("b", 7, MAR_03), ("c", 3, None), ("b", 6, MAR_03)]
    warehouse.fold_in(
        PARTITIONED_TABLE,
        create_df(spark, new_rows, SCHEMA),
        ["key"],
        aggregate_max_value,
    )
    assert_same_rows(warehouse.read(PARTITIONED_TABLE), [ROWS[1], *new_rows[:3]])
    assert_same_rows(reducer_inputs[-1], [ROWS[0], new_rows[0]])


def test_upsert_prefilters_existing_rows_when_keys_exceed_the_broadcast_threshold(
    spark, monkeypatch
):
    for module in ("operators.joins", "sources.warehouse"):
        monkeypatch.setattr(f"snapmart.{module}.BROADCAST_BYTES", 0)
    warehouse = Warehouse.scratch(spark)
    unchanged_rows = [("b", 2, MAR_02), ("d", 4, None)]
    warehouse.replace_table(
        PARTITIONED_TABLE, create_df(spark, ROWS + unchanged_rows, SCHEMA)
    )
    changes = [ROWS[0], (None, 20, MAR_02), ("c", 30, None), ("e", 5, MAR_03)]
    with patch.object(joins, "sift", wraps=joins.sift) as prefilter_spy:
        warehouse.upsert(PARTITIONED_TABLE, create_df(spark, changes, SCHEMA), ["key"])
    assert prefilter_spy.call_count == 2
    assert_same_rows(warehouse.read(PARTITIONED_TABLE), changes + unchanged_rows)
