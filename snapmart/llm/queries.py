"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from snapmart.llm import documents
from snapmart.llm.archive import PAGE_FIELD, REFERS_TO_PAGE_FIELD, ContentArchive
from snapmart.llm.bpe import BytePairCodec
from snapmart.llm.exact_dedup import DigestIndex
from snapmart.llm.minmax import SimilarityConfig
from snapmart.llm.mixing import plan_mix, assign_cyclic_weights
from snapmart.llm.near_dedup import near_duplicate_groups
from snapmart.llm.pretokens import tokenizer_path
from snapmart.llm.quality import quality_report
from snapmart.llm.sharding import assign_shards, link_exact_duplicates
from snapmart.llm.substrings import remove_repeated_passages
from snapmart.llm.token_counts import count_tokens
from snapmart.llm.toxicity import train_chain
from snapmart.llm.warc import get_header_field

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
NUM_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with a budget of 150% of all words, cyclic weights 5, 2, 1 and a two-epoch cap."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budget=1.5, max_epochs=2
    )


def token_digests(decoded_df: DataFrame) -> DataFrame:
    """Return each row's token ``ids`` with SHA-256 digests of the ids and the decoded text."""
    return decoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's toxicity probability with a spam-then-toxicity classifier chain."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").withColumn(
        "spam", col("quality") == 0
    )
    scored_df = train_chain(docs, labels, ["spam", "toxic"]).score(docs)
    return scored_df.select("doc_id", "toxic", "toxic_score", "spam", "spam_score")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the fixed or learned rule that rejects it, if any."""
    docs = read_table(spark, data_dir, "documents")
    return quality_report(docs, read_table(spark, data_dir, "labels")).drop("text_hash")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir))
    encoded_df = codec.encode(read_table(spark, data_dir, "documents"))
    return token_digests(codec.decode(encoded_df)).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as WARC records, read them back and return each record's metadata."""
    archive = ContentArchive.scratch(spark)
    archive.add_pages(read_table(spark, data_dir, "pages"))
    record = col("record")
    return archive.records().select(
        get_header_field(record, PAGE_FIELD).cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        get_header_field(record, "WARC-Type").alias("record_type"),
        get_header_field(record, REFERS_TO_PAGE_FIELD).cast("long").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(read_table(spark, data_dir, "documents")).drop("text_hash")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 50-word windows seen in earlier documents, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count, co-locating exact duplicates."""
    docs = read_table(spark, data_dir, "documents")
    metadata_df = docs.select(
        documents.doc_id(),
        (octet_length(documents.text()).cast("long") + 1).alias("size"),
        crc32(documents.text().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(metadata_df, link_exact_duplicates(docs), NUM_SHARDS).select(
        *metadata_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a digest index in two appends and identify the canonical document for each text."""
    docs = read_table(spark, data_dir, "documents")
    return DigestIndex.scratch(spark).add(docs, steps=2).drop("text_hash")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, percent=85)
    ).drop("text_hash")
