"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from snapmart import sqltext

# Column names that the operators use internally and that may collide with input columns.
CONFLICTING_COLUMNS = (
    "row text_hash kept digest count size shard slot position ids terms component node bucket "
    "variant copies weight target n_words quality draw _copy _row _slice _lookup_doc_id _lane"
).split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words in which n-grams of a few words are unlikely to repeat."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "dis",
        "en",
        "fla",
        "go",
        "hü",
        "is",
        "ké",
        "lo",
        "mi",
        "nor",
    ]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and long texts, duplicate rows, and duplicate/null/extreme IDs."""
    shared_text = random_text(900, 70)
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, "one"),
        (905, "ONE"),
        (906, "É\u00a0x\u2003y \x00 \x1c\x85 😀 İ ΟΔΟΣ"),
        (907, "é\u00a0x\u2003y \x00 \x1c\x85 😀 İ ΟΔΟΣ"),
        (908, random_text(908, 60_000)),
        (909, "again " * 3_000),
        (910, shared_text),
        (910, shared_text),
        (910, random_text(910, 60)),
        (None, shared_text + " more"),
        (None, random_text(911, 55)),
        (None, None),
        (-(2**63), random_text(912, 52)),
        (2**63 - 2, random_text(912, 52).upper()),
    ]


def make_dataframe(
    spark: SparkSession, schema: pa.Schema, rows: Sequence[tuple]
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: lit(name) for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def make_docs(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and an optional source."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
    )
    return make_dataframe(spark, schema, rows)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))


def reference_result(
    query_name: str, data_dir: str, table_name: str = "documents"
) -> pa.Table:
    """Run the named reference SQL query in DuckDB against a table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return pa.table(connection.sql(sqltext.statement(query_name)))


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Count the occurrences of each row for order-insensitive comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*(columns or rows.columns)).collect()
    return Counter(map(tuple, rows))


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
