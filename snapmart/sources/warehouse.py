"""Read and write partitioned Parquet tables in a catalog namespace.

Every write is a dynamic partition overwrite: Spark stages the new files and commits them
only after all tasks have succeeded. A lost executor or a failed job leaves the table
unchanged, and a write may read from its own target table. Partitions are committed one by one,
so a table supports only one writer at a time, except for appends with different load ids.
"""

import functools
import math
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    collect_set,
    concat_ws,
    expr,
    isnull,
    lit,
    nullif,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from snapmart.functions.columns import null_safe_isin
from snapmart.operators.joins import BROADCAST_BYTES, having, lookup_join, without
from snapmart.session import (
    list_matching,
    make_folder,
    materialize,
    run_concurrently,
    create_scratch_folder,
    clone_session,
)

LOAD_ID = "load_id"
DEFAULT_SHARDS = 32
_SHARD_COLUMN = "shard"
# A table's shard count is recorded in an empty marker folder named <prefix><count>.
_SHARD_COUNT_PREFIX = "_shards_"
_KEYS_IN_ONE_SHARD = 2_000
# Compacted loads share this partition value and keep their original ids in a hidden column.
_SETTLED = "_settled"
_SETTLED_FROM = "settled_from"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DYNAMIC_OVERWRITE = "'partitionOverwriteMode' = 'dynamic'"
_PARALLEL_DROPS = 8
# Estimated broadcast size of one key field, excluding string contents.
_FIELD_BYTES = 16
# Jobs that write no files can share a table's folder if cleanup and _SUCCESS markers are disabled.
_CONCURRENT_WRITE_SETTINGS = {
    "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Only the V2 Parquet reader pushes counts down to file footers, and catalog tables never use it.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``partition_by`` lists low-cardinality columns, such as a date. Merge targets also set a
    ``shard_by`` key, whose hash subdivides each of those partitions. Many tasks can write and
    read one partition, so neither choice limits parallelism.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    shard_by: str | None = None

    @property
    def partition_columns(self) -> tuple[str, ...]:
        """The physical partition columns, including the shard column if there is one."""
        return (
            (*self.partition_by, _SHARD_COLUMN) if self.shard_by else self.partition_by
        )

    @property
    def takes_appends(self) -> bool:
        """Whether the table is partitioned by load id and therefore supports appends."""
        return LOAD_ID in self.partition_by

    @property
    def stored_schema(self) -> str:
        """The physical schema, including hidden columns."""
        shard = f", {_SHARD_COLUMN} bigint" if self.shard_by else ""
        return (
            self.schema
            + shard
            + (f", {_SETTLED_FROM} string" if self.takes_appends else "")
        )


# Compaction log: one row per load and parent partition (``part``) whose compaction has started.
_SETTLED_LOADS = Table(
    "settled_loads",
    "id string, part string, table_name string",
    partition_by=("table_name",),
)


def new_load_id() -> str:
    """Generate a unique load id for an append."""
    return f"load-{uuid.uuid4().hex}"


def estimate_shard_count(df: DataFrame, key: str = "coin_id") -> int:
    """Estimate a shard count. Shard count and size both grow as the square root of key count."""
    num_keys = df.agg(approx_count_distinct(key)).first()[0]
    return max(1, math.ceil(math.sqrt(num_keys / _KEYS_IN_ONE_SHARD)))


def _format_partition_values(partitions: Iterable[tuple]) -> set[tuple[str, ...]]:
    """Format partition values as strings, matching the catalog's listing."""
    return {
        tuple(_NULL_PARTITION if value is None else str(value) for value in partition)
        for partition in partitions
    }


def _filter_to_load_partitions(
    table: Table, df: DataFrame, loads: Sequence[tuple]
) -> DataFrame:
    """Filter each partition column except the load id to the values found in ``loads``."""
    for index, col in enumerate(table.partition_by):
        if col != LOAD_ID:
            df = df.filter(null_safe_isin(col, (load[index] for load in loads)))
    return df


@dataclass(frozen=True)
class _Staged:
    """Materialized rows for a table, with their affected partitions and key columns."""

    layout: tuple[str, ...]
    rows: DataFrame
    key_columns: list[str]
    touched: list[Row]

    @classmethod
    def of(cls, table: Table, df: DataFrame, keys: Sequence[str] = ()) -> "_Staged":
        """Materialize ``df`` and collect each partition's values, hash and estimated key size."""
        partition_cols = table.partition_columns
        staged = materialize(df)
        key_columns = list(dict.fromkeys((*keys, *partition_cols)))
        string_keys = [
            col
            for col, dtype in staged.dtypes
            if col in key_columns and dtype == "string"
        ]
        fixed_bytes = lit(_FIELD_BYTES * len(key_columns))
        key_bytes = sum(
            (zeroifnull(octet_length(col)) for col in string_keys), fixed_bytes
        )
        key_sizes = staged.groupBy(*partition_cols).agg(
            F.sum(key_bytes).alias("key_bytes")
        )
        partition_stats = key_sizes.select(
            struct(*partition_cols).alias("values"),
            expr(cls._name(partition_cols)).alias("name"),
            "key_bytes",
        )
        return cls(partition_cols, staged, key_columns, partition_stats.collect())

    @staticmethod
    def _name(partition_cols: Sequence[str]) -> str:
        return f"xxhash64({', '.join(f'string({col})' for col in partition_cols)})"

    @property
    def partitions(self) -> list[tuple]:
        """The values of the affected partitions."""
        return [tuple(partition["values"]) for partition in self.touched]

    @property
    def in_partitions(self) -> Column:
        """A predicate that matches the affected partitions."""
        # The metastore can prune on the first column. The hashes then select the exact partitions.
        hashes = ", ".join(str(partition["name"]) for partition in self.touched)
        hash_matches = expr(f"{self._name(self.layout)} IN ({hashes or 'NULL'})")
        return (
            null_safe_isin(
                self.layout[0], (partition[0] for partition in self.partitions)
            )
            & hash_matches
        )

    def split(self, partitions: set[tuple]) -> tuple["_Staged", "_Staged"]:
        """Split the staged rows into those inside ``partitions`` and those outside."""
        inside, outside = [], []
        for partition in self.touched:
            (
                inside
                if _format_partition_values([partition["values"]]) <= partitions
                else outside
            ).append(partition)
        subsets = (replace(self, touched=touched) for touched in (inside, outside))
        return tuple(
            replace(subset, rows=self.rows.filter(subset.in_partitions))
            for subset in subsets
        )

    def against(self, target: DataFrame, how: str) -> DataFrame:
        """Semi- or anti-join the affected partitions of ``target`` with the staged keys."""
        df = target.filter(self.in_partitions)
        keys = self.rows.select(*self.key_columns)
        if sum(partition["key_bytes"] for partition in self.touched) <= BROADCAST_BYTES:
            return lookup_join(df, broadcast(keys), self.key_columns, how)
        return {"left_semi": having, "left_anti": without}[how](
            df, keys, self.key_columns
        )


@dataclass(frozen=True)
class Warehouse:
    """A namespace, created on first use in ``location`` or else in Spark's warehouse folder.

    Tables are also created on first use and recover any files already in their folder, so a
    session without a persistent catalog still sees the data from earlier sessions.
    ``shards`` applies only to new tables; existing tables keep their original shard count.
    """

    spark: SparkSession
    namespace: str
    location: str | None = None
    shards: int = DEFAULT_SHARDS
    _shards_of: dict[str, int] = field(default_factory=dict, compare=False, repr=False)
    _safe_to_write: set[str] = field(default_factory=set, compare=False, repr=False)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.namespace, re.ASCII):
            raise ValueError(f"Not a valid namespace name: {self.namespace!r}")
        if self.shards < 1:
            raise ValueError("A table needs at least one shard.")

    @classmethod
    def scratch(cls, spark: SparkSession, shards: int = 1) -> "Warehouse":
        """Return a new, empty namespace in the cluster's shared folder. Shards only help merges."""
        folder = create_scratch_folder(spark, "warehouse")
        return cls(spark, f"snapmart_{uuid.uuid4().hex}", folder, shards)

    def using(self, spark: SparkSession) -> "Warehouse":
        """Return a copy bound to another session, such as a micro-batch's."""
        return replace(self, spark=spark)

    def qualified(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this namespace."""
        return f"`{self.namespace}`.`{name}`"

    def ensure(self, table: Table) -> str:
        """Create the namespace and table if missing, and return the qualified table name."""
        name = self.qualified(table.name)
        if not self.spark.catalog.tableExists(name):
            partition_cols = ", ".join(table.partition_columns)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({table.stored_schema}) USING parquet "
                f"OPTIONS ({_DYNAMIC_OVERWRITE}, 'compression' = 'zstd') "
                + (f"PARTITIONED BY ({partition_cols}) " if partition_cols else "")
                + "LOCATION {folder}",
                folder=make_folder(self.spark, self._folder(table)),
            )
            self._safe_to_write.add(name)
            if partition_cols:
                self.spark.catalog.recoverPartitions(name)
        return name

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows. A table that was never written is empty."""
        df = self._scan(self.ensure(table))
        if _SETTLED_FROM in df.columns:
            df = df.withColumn(LOAD_ID, coalesce(_SETTLED_FROM, LOAD_ID))
        return df.drop(_SHARD_COLUMN, _SETTLED_FROM)

    def read_unsettled(self, table: Table) -> DataFrame:
        """Read the loads not yet compacted by :meth:`settle`, pruning all other partitions."""
        return (
            self._scan(self.ensure(table))
            .filter(F.col(LOAD_ID) != _SETTLED)
            .drop(_SETTLED_FROM)
        )

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        """Read one load. Until it is compacted, only its own files are scanned."""
        load_ids = (
            [load_id, _SETTLED] if self._is_settled(table, load_id) else [load_id]
        )
        df = self._scan(self.ensure(table)).filter(null_safe_isin(LOAD_ID, load_ids))
        return df.filter(null_safe_isin(_SETTLED_FROM, [load_id, None])).drop(
            LOAD_ID, _SETTLED_FROM
        )

    def read_beside(self, table: Table, load_id: str) -> DataFrame:
        """Read the table, pruning the partitions of ``load_id``.

        Returns the rows of all other loads, plus this load's rows once it has been compacted.
        """
        df = self._scan(self.ensure(table)).filter(F.col(LOAD_ID) != load_id)
        return df.drop(LOAD_ID, _SETTLED_FROM)

    def read_partitions(self, table: Table) -> DataFrame:
        """Return the table's partition values from the catalog, without opening any files."""
        partition_cols = table.partition_columns
        dtypes = dict(self.spark.table(self.ensure(table)).dtypes)
        partitions = pa.Table.from_pylist(
            [
                dict(zip(partition_cols, partition))
                for partition in self._partitions(table)
            ],
            pa.schema((col, pa.string()) for col in partition_cols),
        )
        casts = {
            col: nullif(col, lit(_NULL_PARTITION)).cast(dtypes[col])
            for col in partition_cols
        }
        return self.spark.createDataFrame(partitions).withColumns(casts)

    def was_written(self, table: Table) -> bool:
        """Return whether a partitioned table has ever had rows, without creating or reading it."""
        return bool(list_matching(self.spark, self._folder(table), "*=*"))

    def read_shards(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the shards that the keys in ``df`` hash to."""
        shards = (
            self._with_hidden_columns(table, df)
            .agg(collect_set(_SHARD_COLUMN))
            .first()[0]
        )
        return (
            self._scan(self.ensure(table))
            .filter(null_safe_isin(_SHARD_COLUMN, shards))
            .drop(_SHARD_COLUMN)
        )

    def replace_table(self, table: Table, df: DataFrame) -> int:
        """Overwrite the whole table with ``df`` and return the row count."""
        return self._overwrite_partitions(table, df, replacing=self._partitions(table))

    def replace_partitions(self, table: Table, df: DataFrame) -> int:
        """Overwrite the partitions present in ``df`` and return the row count."""
        return self._overwrite_partitions(table, df)

    def replace_days(self, table: Table, df: DataFrame, days: Iterable[date]) -> int:
        """Like :meth:`replace_partitions`, but also drop partitions of ``days`` not in ``df``."""
        day_values = _format_partition_values((day,) for day in days)
        replaced = [
            partition
            for partition in self._partitions(table)
            if partition[:1] in day_values
        ]
        return self._overwrite_partitions(table, df, replaced)

    def append(self, table: Table, df: DataFrame, load_id: str | None = None) -> int:
        """Append ``df`` as one load and return the row count.

        Each load has its own partitions, so retries are idempotent: appending the same rows with
        the same ``load_id`` overwrites the first attempt. If that load has since been compacted,
        nothing is written.
        """
        if not table.takes_appends:
            raise ValueError(
                f"{table.name} takes no appends: it is not partitioned by {LOAD_ID}"
            )
        if load_id == _SETTLED:
            raise ValueError(f"The load id {_SETTLED} is reserved.")
        if load_id and self._is_settled(table, load_id):
            return df.count()
        with_load_id = df.withColumn(LOAD_ID, lit(load_id or new_load_id()))
        return self._overwrite_partitions(table, with_load_id)

    def settle(
        self,
        table: Table,
        min_loads: int = 1,
        where: Column | None = None,
        bulk_rows: int | None = None,
    ) -> int:
        """Compact load partitions into one per day and return how many were compacted.

        A day, or other parent partition, is compacted once it has ``min_loads`` uncompacted loads.
        Rows and their load ids are preserved, and the compaction log prevents those loads from
        being appended again. Readers may see duplicates until the job ends. An interrupted job
        is completed by rerunning it. ``where`` is a filter on partition columns.

        A load with at least ``bulk_rows`` rows on a day is skipped while it holds more than half
        of that day's rows. Such a day has two partitions, and only the smaller is rewritten.
        """
        predicate = lit(True) if where is None else where
        is_uncompacted = F.col(LOAD_ID) != _SETTLED
        df = self._scan(self.ensure(table)).filter(predicate)
        if bulk_rows is None:
            sizes = df.filter(is_uncompacted).groupBy(*table.partition_by).count()
        else:
            sizes = self._partition_sizes(table, predicate)
        pending = _Staged.of(table, self._due_loads(table, sizes, min_loads, bulk_rows))
        if not pending.partitions:
            return 0
        self.upsert(
            _SETTLED_LOADS, pending.rows.drop(*table.partition_by), ["id", "part"]
        )

        existing = _filter_to_load_partitions(
            table, df.filter(~is_uncompacted), pending.partitions
        )
        existing = existing.withColumn(LOAD_ID, F.col(_SETTLED_FROM))
        # An interrupted job can leave a load in both the compacted partition and its own.
        compacted = without(existing, pending.rows, table.partition_by).unionByName(
            df.filter(pending.in_partitions)
        )
        load_cols = {_SETTLED_FROM: F.col(LOAD_ID), LOAD_ID: lit(_SETTLED)}
        self._overwrite_partitions(
            table, compacted.withColumns(load_cols), replacing=pending.partitions
        )
        return len(pending.partitions)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` with ``combine(existing, df)``.

        Other partitions are neither read nor written. Returns ``df``, materialized before writing.
        """
        staged = _Staged.of(table, self._with_hidden_columns(table, df))
        if staged.partitions:
            existing = self._scan(self.ensure(table)).filter(staged.in_partitions)
            self._overwrite_partitions(
                table, combine(existing, staged.rows), staged.partitions
            )
        return staged.rows.select(*df.columns)

    def upsert(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, matching on ``keys`` within each partition.

        Only partitions with new or changed rows are rewritten.
        """
        self._merge_by_key(table, df, keys, lambda matched, updates: updates)

    def fold_in(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``reduce`` to the union of ``df`` and its matching rows, and upsert the result.

        ``df`` is pre-aggregated, so ``reduce`` must give the same result however its input is
        split. Returns the pre-aggregated rows, which can be reused without recomputing ``df``.
        """
        staged = self._merge_by_key(
            table,
            reduce(df),
            keys,
            lambda matched, updates: reduce(matched.unionByName(updates)),
        )
        return staged.rows.drop(_SHARD_COLUMN, _SETTLED_FROM)

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view, which reflects later changes to its tables."""
        self._ensure_namespace()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def has_view(self, name: str) -> bool:
        """Return whether the view exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read_view(self, name: str) -> DataFrame:
        """Read the current rows of a published view."""
        return self._scan(self.qualified(name))

    def _merge_by_key(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> _Staged:
        """Merge ``df`` by key. Rows in new partitions cannot conflict, so they are not compared."""
        staged = _Staged.of(table, self._with_hidden_columns(table, df), keys)
        if not staged.partitions:
            return staged
        to_merge, to_insert = staged.split(self._partitions(table))
        outputs = [to_insert.rows] if to_insert.partitions else []
        if to_merge.partitions:
            target = self._scan(self.ensure(table))
            matched = materialize(
                to_merge.against(target, "left_semi").select(*df.columns)
            )
            merged = resolve(matched, to_merge.rows.select(*df.columns)).select(
                *df.columns
            )
            diff = self._with_hidden_columns(table, merged.exceptAll(matched))
            changed = _Staged.of(table, diff, keys)
            if changed.partitions:
                outputs += [changed.against(target, "left_anti"), changed.rows]
        if outputs:
            self._overwrite_partitions(
                table, functools.reduce(DataFrame.unionByName, outputs)
            )
        return staged

    def _ensure_namespace(self) -> str:
        """Create the namespace if it is missing, and return its folder."""
        ddl = f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`"
        if self.location:
            folder = make_folder(self.spark, self.location)
            self.spark.sql(ddl + " LOCATION {folder}", folder=folder)
        else:
            self.spark.sql(ddl)
        return unquote(
            self.spark.catalog.getDatabase(f"`{self.namespace}`").locationUri
        )

    def _folder(self, table: Table) -> str:
        return f"{self._ensure_namespace()}/{table.name}"

    def _scan(self, name: str) -> DataFrame:
        # The cached file listing may be stale if another session, such as a stream's, has written.
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def _shard_count(self, table: Table) -> int:
        if table.name not in self._shards_of:
            folder = self._folder(table)
            markers = list_matching(self.spark, folder, f"{_SHARD_COUNT_PREFIX}*")
            count = (
                int(min(markers).removeprefix(_SHARD_COUNT_PREFIX))
                if markers
                else self.shards
            )
            make_folder(self.spark, f"{folder}/{_SHARD_COUNT_PREFIX}{count}")
            self._shards_of[table.name] = count
        return self._shards_of[table.name]

    def _with_hidden_columns(self, table: Table, df: DataFrame) -> DataFrame:
        if table.shard_by:
            shard = pmod(xxhash64(table.shard_by), lit(self._shard_count(table)))
            df = df.withColumn(_SHARD_COLUMN, shard)
        if table.takes_appends and _SETTLED_FROM not in df.columns:
            df = df.withColumn(_SETTLED_FROM, lit(None).cast("string"))
        return df

    def _footer_counts(self, table: Table) -> DataFrame:
        """Count the rows per partition in the table's folder, reading only Parquet footers."""
        folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._folder(table))
        reader = clone_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS).read.schema(
            table.stored_schema
        )
        return reader.parquet(folder).groupBy(*table.partition_by).count()

    def _partition_sizes(self, table: Table, predicate: Column) -> DataFrame:
        """Count the rows per partition matching ``predicate``, for days with uncompacted loads."""
        catalog_partitions = self.read_partitions(table).filter(predicate)
        loads = catalog_partitions.filter(F.col(LOAD_ID) != _SETTLED).collect()
        counts = _filter_to_load_partitions(
            table, self._footer_counts(table), loads
        ).filter(F.col("count") > 0)
        sizes = self.spark.createDataFrame(counts.toArrow())
        # Exclude loads not yet in the catalog, which would be dropped without being copied.
        return lookup_join(sizes, catalog_partitions, table.partition_by, "left_semi")

    def _due_loads(
        self, table: Table, sizes: DataFrame, min_loads: int, bulk_rows: int | None
    ) -> DataFrame:
        """Return the partitions to compact, with their compaction log entries.

        A day qualifies if it has at least ``min_loads`` loads or an interrupted compaction.
        """
        parent_cols = [col for col in table.partition_by if col != LOAD_ID]
        log_entry = {
            "id": F.col(LOAD_ID),
            "part": concat_ws("/", *parent_cols),
            "table_name": lit(table.name),
        }
        window = Window.partitionBy("table_name", "part")
        size = F.col("count")
        is_uncompacted = F.col(LOAD_ID) != _SETTLED
        compaction_log = self.read(_SETTLED_LOADS).withColumn("begun", lit(True))
        loads = sizes.withColumns(log_entry).join(
            compaction_log, list(log_entry), "left"
        )
        if bulk_rows is not None:
            is_bulk = (
                (size >= bulk_rows)
                & (2 * size > F.sum(size).over(window))
                & isnull("begun")
            )
            loads = loads.withColumn("folds", is_uncompacted & ~is_bulk).filter("folds")
        is_due = (F.count("*").over(window) >= min_loads) | (
            F.count("begun").over(window) > 0
        )
        return (
            loads.withColumn("due", is_due)
            .filter("due")
            .select(*table.partition_by, *log_entry)
        )

    def _is_settled(self, table: Table, load_id: str) -> bool:
        if not list_matching(
            self.spark, self._folder(_SETTLED_LOADS), f"*={table.name}"
        ):
            return False
        matches_load = (F.col("table_name") == table.name) & (F.col("id") == load_id)
        return not self.read(_SETTLED_LOADS).filter(matches_load).isEmpty()

    def _overwrite_partitions(
        self, table: Table, df: DataFrame, replacing: Iterable[tuple] = ()
    ) -> int:
        """Write ``df``, drop unwritten partitions in ``replacing``, and return the row count."""
        name = self.ensure(table)
        if name not in self._safe_to_write:
            if (
                _DYNAMIC_OVERWRITE
                not in self.spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
            ):
                raise ValueError(
                    f"{name} lacks OPTIONS ({_DYNAMIC_OVERWRITE}); writes erase it"
                )
            self._safe_to_write.add(name)
        output = self._with_hidden_columns(table, df)
        # Rebalancing coalesces a small partition into one file and splits a large one across many.
        rebalanced = output.hint("rebalance", *table.partition_columns)
        observation = Observation()
        metric_exprs = [F.count("*").alias("rows")]
        if replaced := _format_partition_values(replacing):
            metric_exprs.append(
                collect_set(struct(*table.partition_columns)).alias("partitions")
            )
        observed = rebalanced.select(self.spark.table(name).columns).observe(
            observation, *metric_exprs
        )
        observed.write.insertInto(name, overwrite=True)
        metrics = observation.get
        if stale_partitions := replaced - _format_partition_values(
            metrics.get("partitions", ())
        ):
            self._drop_partitions(table, sorted(stale_partitions))
        return metrics["rows"]

    def _partitions(self, table: Table) -> set[tuple]:
        if not table.partition_columns:
            return set()
        listing = self.spark.sql(f"SHOW PARTITIONS {self.ensure(table)}").collect()
        return {
            tuple(unquote(part.partition("=")[2]) for part in row[0].split("/"))
            for row in listing
        }

    def _drop_partitions(self, table: Table, partitions: Sequence[tuple]) -> None:
        """Drop partitions concurrently, since each drop runs its own very small Spark job."""
        warehouse = self.using(clone_session(self.spark, _CONCURRENT_WRITE_SETTINGS))

        def drop_slice(offset: int) -> None:
            for partition in partitions[offset::_PARALLEL_DROPS]:
                warehouse._drop_partition(table, partition)

        workers = (
            functools.partial(drop_slice, offset) for offset in range(_PARALLEL_DROPS)
        )
        run_concurrently(self.spark, *workers)

    def _drop_partition(self, table: Table, partition: tuple) -> None:
        """Truncate a partition before dropping it, so a later session cannot recover its rows."""
        name = self.qualified(table.name)
        partition_cols = table.partition_columns
        values = {
            col: value
            for col, value in zip(partition_cols, partition)
            if value != _NULL_PARTITION
        }
        spec = ", ".join(
            f"{col} = {{{col}}}" if col in values else f"{col} = NULL"
            for col in partition_cols
        )
        nulls = ", ".join(
            "NULL"
            for col in self.spark.table(name).columns
            if col not in partition_cols
        )
        empty_query = f"SELECT {nulls} WHERE false"
        self.spark.sql(
            f"INSERT OVERWRITE {name} PARTITION ({spec}) {empty_query}", **values
        )
        self.spark.sql(f"ALTER TABLE {name} DROP PARTITION ({spec})", **values)
