"""Build and parse WARC 1.1 (ISO 28500) record headers, and read and write WARC files.

A record is represented as a ``header`` (every byte before the payload, including the HTTP header)
and a ``payload``. Concatenating them and appending two CRLFs reproduces the record byte for byte.
"""

import gzip
import io
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    substring,
    substring_index,
)

LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2
_BATCH_BYTES = 8 * 1024 * 1024


def build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a WARC or HTTP header with its terminating blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws(LINE_END, lit(first_line), *lines), lit(BLANK_LINE))


def get_header_field(record: Column, name: str) -> Column:
    """Extract a WARC field's value from a record or its header, or null if the field is missing."""
    fields = substring_index(record.cast("string"), BLANK_LINE, 1)
    return get(
        regexp_extract_all(fields, lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)"), 1), 0
    )


def build_record(header: Column, payload: Column) -> Column:
    """Serialize a header and payload as a binary WARC record."""
    return concat(header, payload, lit(BLANK_LINE.encode()))


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = 50_000
) -> None:
    """Write the binary column ``record`` as gzipped WARC files to a new directory.

    Uses Spark's built-in writer, so task retries leave no duplicates. The writer names the files
    ``part-*.txt.gz`` and compresses each as a whole rather than record by record.
    """
    record = col("record")
    unterminated = substring(record, 1, F.length(record) - len(BLANK_LINE)).cast(
        "string"
    )
    writer = records.select(unterminated).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="gzip", lineSep=BLANK_LINE)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``header`` and ``payload`` of every record in plain or gzipped WARC files.

    A task holds one file's raw bytes in memory and decompresses them incrementally. A truncated
    or malformed file fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse_files, "header binary, payload binary")


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("header", pa.binary()), ("payload", pa.binary())])
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            for header, payload in _parse_records(stream, path.as_py()):
                records.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    line_end = LINE_END.encode()
    blank_line = BLANK_LINE.encode()
    while version := stream.readline():
        lines, fields = [version], {}
        while version.startswith(b"WARC/") and lines[-1] not in (line_end, b""):
            lines.append(stream.readline())
            name, _, value = lines[-1].partition(b":")
            fields[name.lower()] = value.strip().lower()
        length = fields.get(b"content-length", b"")
        block = stream.read(int(length)) if length.isdigit() else None
        if block is None or stream.read(len(blank_line)) != blank_line:
            raise ValueError(f"Malformed or cut-off WARC record in {path}")
        payload_offset = 0
        if fields.get(b"warc-type") == b"revisit":
            payload_offset = len(block)
        elif fields.get(b"content-type", b"").startswith(b"application/http"):
            payload_offset = len(block) - len(block.partition(blank_line)[2])
        yield b"".join(lines) + block[:payload_offset], block[payload_offset:]
