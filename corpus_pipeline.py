"""Prepare training tokens from raw documents: filter, deduplicate, mix and encode.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing ``documents.parquet`` and ``labels.parquet``. Each stage takes
a session, the previous stage's full output, and that directory. Stage outputs are written to shared
storage and reloaded, so executor loss never triggers recomputation of an earlier stage. All stages
except the last preserve the input schema, including extra columns. Null texts are treated as empty,
long texts are not truncated, and empty input produces empty output. See
:mod:`snapmart.llm.documents` for the handling of null and duplicate ids.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from snapmart.llm.bpe import BytePairCodec
from snapmart.llm.exact_dedup import DigestIndex
from snapmart.llm.mixing import apply_mix
from snapmart.llm.near_dedup import drop_near_duplicates
from snapmart.llm.pretokens import tokenizer_path
from snapmart.llm.quality import drop_low_quality
from snapmart.llm.queries import (
    ENCODING_TOKENIZER,
    read_table,
    token_digests,
    training_mix,
)
from snapmart.llm.storage import write_and_reload
from snapmart.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail static or learned quality rules, including null and empty texts."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return DigestIndex.scratch(spark).deduplicate(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target share.

    Each row appears at most twice and keeps its original id.
    """
    return apply_mix(docs, training_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates, and decode it to get a verification digest."""
    return token_digests(
        BytePairCodec(spark, tokenizer_path(ENCODING_TOKENIZER)).round_trip(docs)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
