"""Readers for the landing folder, where collectors write newline-delimited JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

from snapmart.session import list_matching, clone_session

# By default a file stream ignores files that are a week older than the newest one.
NO_AGE_LIMIT = {"maxFileAge": "36500d"}


def _small_files_session(spark: SparkSession) -> SparkSession:
    """Clone the session with settings tuned for many small files.

    By default, Spark runs one listing task per file in a batch and one read task per 32 files.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return clone_session(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism
            ),
            "spark.sql.files.openCostInBytes": "256k",
        },
    )


def _with_file_name(df: DataFrame, content_col: str) -> DataFrame:
    # Spark URL-encodes file names but leaves "+" as is. Escape it so it isn't decoded as a space.
    escaped = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return df.select(
        url_decode(escaped).alias("file_name"), col("value").alias(content_col)
    )


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List non-empty files that Spark skips for their '_' or '.' prefix, excluding checksums."""
    file_sizes = list_matching(spark, folder, "[_.]*")
    return sorted(
        name for name, size in file_sizes.items() if size and not name.endswith(".crc")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per line: ``file_name`` and ``line_text``. Large files split across tasks."""
    return _with_file_name(
        _small_files_session(spark).read.text(folder, lineSep="\n"), "line_text"
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_lines`. A file's lines all arrive in one micro-batch."""
    reader = _small_files_session(spark).readStream.options(**NO_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_name(reader.text(folder, lineSep="\n"), "line_text")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per file: ``file_name`` and ``body``, as in the ``landing_files`` table."""
    return _with_file_name(
        _small_files_session(spark).read.text(folder, wholetext=True), "body"
    )
