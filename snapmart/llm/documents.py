"""The document table contract, and helpers for filtering documents by an operator's report.

Operators require an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- Null text is treated as an empty string. Texts are never truncated.
- A document is keyed by its id and a hash of its text, so ids may be duplicated or null. When
  selecting the smallest or largest id, nulls rank last and the hash breaks ties.
- Reports have one row per input row, and duplicate rows get the same result.
- Extra columns are ignored regardless of name, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- The input may be scanned more than once, so materialize it if it is expensive to compute.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    to_json,
    translate,
    xxhash64,
)

from snapmart.llm.storage import write_and_reload
from snapmart.operators.joins import broadcast_if_small, lookup_join, without

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ("doc_id", "text_hash")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def key() -> list[Column]:
    """Return the column expressions for :data:`DOCUMENT_KEY`."""
    return [doc_id(), xxhash64(text()).alias("text_hash")]


def words(column: Column) -> Column:
    """Split a string column into non-empty words on ASCII whitespace."""
    return regexp_extract_all(column, lit(WORD_PATTERN), 0)


def ascii_lower(column: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def pack_rows(docs: DataFrame, *extra_keys: Column) -> DataFrame:
    """Select the key columns and nest the input in a ``row`` struct to avoid name collisions."""
    return docs.select(*key(), *extra_keys, struct("*").alias("row"))


def deduplicate_by_key(
    rows: DataFrame, report: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deterministically deduplicate :func:`pack_rows` output for keys duplicated in ``report``.

    Duplicate keys are found in the narrow report, so only the texts for those keys are grouped.
    """
    duplicate_keys = write_and_reload(
        report.groupBy(*keys).count().filter(col("count") > 1).drop("count")
    )
    if duplicate_keys.isEmpty():
        return rows
    duplicate_rows = lookup_join(
        rows, broadcast_if_small(duplicate_keys), keys, "left_semi"
    )
    deduplicated = duplicate_rows.groupBy(*keys).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return without(rows, duplicate_keys, keys).unionByName(deduplicated)


def select_kept_documents(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``report``, deduplicated by document key."""
    keep_flags = write_and_reload(report.select(*DOCUMENT_KEY, "kept"))
    kept_rows = without(pack_rows(docs), keep_flags.filter(~col("kept")), DOCUMENT_KEY)
    return deduplicate_by_key(
        kept_rows, keep_flags.filter("kept"), DOCUMENT_KEY
    ).select("row.*")
