"""Helpers for Spark sessions, shared cluster storage and materializing intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Even a small load writes one file per day, which is faster when spread over several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets a long-running stream clean up the checkpointed results of completed batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed row counts are delivered through this queue, which drops events when it is full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Streams and merges repeatedly run the same few hundred stages, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few hundred partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings, or return the active session unchanged.

    These settings do not affect results, and several can only be set at startup.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("snapmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with the given SQL config overrides, leaving the original unchanged."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="snapmart-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory on any Hadoop-compatible file system and return its qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    filesystem.mkdirs(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_matching(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Map each name in ``folder`` matching a glob to its size in bytes (0 for directories)."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    glob = spark._jvm.org.apache.hadoop.fs.Path(f"{escaped_folder}/{pattern}")
    matches = (
        glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob) or ()
    )
    return {
        entry.getPath().getName(): entry.getLen() if entry.isFile() else 0
        for entry in matches
    }


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a new, empty directory under the shared root."""
    return make_folder(
        spark, f"{get_shared_root(spark)}/snapmart-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that the result survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for compression and column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'result')}/rows"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also compute one small aggregate in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
