"""Fault injection helpers for testing job recovery and tracking what a job reads."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import DataFrame

from snapmart.sources.warehouse import Table, Warehouse


@contextmanager
def stopping_after_write_to(table: Table) -> Iterator[None]:
    """Inject a failure right after ``table`` is written, and assert that the enclosed job fails."""
    original_write = Warehouse._overwrite_partitions

    def write_then_fail(warehouse, written_table, *args, **kwargs):
        result = original_write(warehouse, written_table, *args, **kwargs)
        if written_table == table:
            raise RuntimeError("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Warehouse, "_overwrite_partitions", write_then_fail)
        yield


@contextmanager
def unreadable_rows(files: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt Parquet files so that reading their rows fails. Footers stay intact."""
    paths = [Path(unquote(urlparse(file).path)) for file in files]
    checksum_paths = [path.with_name(f".{path.name}.crc") for path in paths]
    originals = {path: path.read_bytes() for path in paths + checksum_paths}
    for path, checksum_path in zip(paths, checksum_paths):
        # Simulate corruption by overwriting all data pages with zeros.
        footer_offset = (
            len(originals[path]) - 8 - int.from_bytes(originals[path][-8:-4], "little")
        )
        path.write_bytes(bytes(footer_offset) + originals[path][footer_offset:])
        checksum_path.write_bytes(b"")
    try:
        yield
    finally:
        for path, content in originals.items():
            path.write_bytes(content)


def with_read_counter(
    df: DataFrame, log_dir: Path
) -> tuple[DataFrame, Callable[[], int]]:
    """Return an instrumented ``df`` and a function giving the total rows read across all scans."""
    log_path = log_dir / "rows read"

    def log_row_counts(batches):
        for batch in batches:
            with log_path.open("a") as log_file:
                log_file.write(f"{batch.num_rows}\n")
            yield batch

    return df.mapInArrow(log_row_counts, df.schema), lambda: sum(
        map(int, log_path.read_text().split())
    )
