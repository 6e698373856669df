"""Replay archived tables, unchanged, in their original delivery format.

Used to restore a landing folder and to backfill a new stream.
"""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    sha2,
    timestamp_micros,
    unix_micros,
    when,
)

from snapmart.functions.columns import ColumnOrName, column
from snapmart.operators.joins import broadcast_if_small, lookup_join
from snapmart.schemas import SNAPSHOT_SCHEMA
from snapmart.sources.landing import NO_AGE_LIMIT


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into time-ordered batches of similar size, keeping equal timestamps together."""
    micros = unix_micros(arrival_col)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        df.agg(percentile_approx(micros, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batches, remaining = [], df
    for cutoff in sorted(set(cutoffs or [])):
        within_cutoff = col(arrival_col) <= timestamp_micros(lit(cutoff))
        batches.append(remaining.filter(within_cutoff))
        remaining = df.filter(~within_cutoff)
    return [*batches, remaining]


def split_runs_by_arrival(responses: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split feed responses into batches by run end time, keeping each run in a single batch."""
    run_ends = responses.groupBy("run_id").agg(F.max("received_at").alias("ended_at"))
    joined = lookup_join(responses, broadcast_if_small(run_ends), ["run_id"], "inner")
    return [
        batch.drop("ended_at")
        for batch in split_by_arrival(joined, "ended_at", num_batches)
    ]


def stream_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream snapshots from the Parquet files that arrive in ``input_dir``."""
    return (
        spark.readStream.schema(SNAPSHOT_SCHEMA)
        .options(**NO_AGE_LIMIT)
        .parquet(input_dir)
    )


def restored_name(file_name: ColumnOrName) -> Column:
    """Return the sanitized file name used by :func:`restore_files`.

    Safe JSON file names are kept. Any other name is replaced by its hash, since it might be too
    long, allow path traversal, be ignored by Spark, or be mistaken for a compressed file.
    """
    name = column(file_name)
    is_safe = name.rlike(r"\A[A-Za-z0-9][\w.-]{0,200}\.(nd)?jsonl?\z")
    return when(is_safe, name).otherwise(sha2(name, 256))


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe=":/@"))


def restore_files(files: DataFrame, folder: str) -> None:
    """Write each ``file_name`` and ``body`` as a file in ``folder``, from the executors."""

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(folder)
        for batch in batches:
            for name, body in zip(batch["file_name"].to_pylist(), batch["body"]):
                # Readers skip dot-prefixed names, so they never see a partially written file.
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path, compression=None) as out:
                    out.write(body.as_buffer())
                filesystem.move(temp_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    renamed = files.select(restored_name("file_name").alias("file_name"), "body")
    renamed.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()
