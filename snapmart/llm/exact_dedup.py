"""Exact deduplication against a persistent index of text digests.

The index is bucketed and sorted by SHA-256 digest. Incoming documents are reduced to one candidate
per digest, and a sort-merge anti-join selects the new digests to append. Neither the index nor
the text is shuffled, and partial aggregation reduces a large duplicate group to one row per task
before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    lower,
    percentile_approx,
    sha2,
    struct,
    unhex,
)

from snapmart.llm import documents
from snapmart.llm.storage import BucketedTable, write_and_reload
from snapmart.operators.joins import salted_lookup_join
from snapmart.session import create_scratch_folder

_INDEX_SCHEMA = "digest binary, keep_id bigint, keep_hash bigint"


class DigestIndex:
    """An index that maps the digest of every text seen so far to its canonical document.

    Texts are compared after ASCII lowercasing. Null is treated as an empty string.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self.table = BucketedTable(spark, folder, _INDEX_SCHEMA, "digest", buckets)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "DigestIndex":
        """Create an empty index in the cluster's shared scratch folder."""
        return cls(spark, create_scratch_folder(spark, "digests"))

    def add(self, docs: DataFrame, steps: int = 1) -> DataFrame:
        """Index the new texts in ``docs`` and return a report with one row per input row.

        An indexed text keeps its canonical document. For a new text, the document with the largest
        id becomes canonical. This is idempotent: adding the same documents again leaves the index
        and the report unchanged. A backlog can be appended in ``steps`` batches, largest ids
        first, so a failure loses only one batch. The batch count does not affect the result.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in ``docs`` with this
        text), ``kept``, ``text_sha256`` and ``text_hash``. All rows with the canonical document's
        key are marked ``kept``. See :mod:`snapmart.llm.documents` for the handling of null ids,
        ties, extra columns and empty input.
        """
        digest = unhex(sha2(documents.ascii_lower(documents.text()), 256))
        digests = write_and_reload(
            docs.select(*documents.key(), digest.alias("digest"))
        )
        for batch_filter in _descending_ranges(digests, steps):
            self.table.append_missing(
                _select_canonical_docs(digests.filter(batch_filter))
            )
        group_sizes = digests.groupBy("digest").agg(count("*").alias("group_size"))
        groups = write_and_reload(
            group_sizes.join(self.table.read().hint("merge"), "digest")
        )
        is_canonical_id = col("doc_id").eqNullSafe(col("keep_id"))
        return salted_lookup_join(digests, groups, ["digest"]).select(
            "doc_id",
            "keep_id",
            "group_size",
            (is_canonical_id & (col("text_hash") == col("keep_hash"))).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "text_hash",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index ``docs`` with :meth:`add` and return its canonical documents, one row per text."""
        return documents.select_kept_documents(docs, self.add(docs))

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to ``folder`` with one file per bucket. Increase ``buckets`` as it grows."""
        new_index = DigestIndex(self.table.spark, folder, buckets or self.table.buckets)
        new_index.table.append_missing(
            self.table.read().repartition(new_index.table.buckets, "digest")
        )
        return new_index


def _select_canonical_docs(digests: DataFrame) -> DataFrame:
    """Select the document with the largest id for each digest, breaking ties by text hash."""
    max_key = F.max(
        struct(col("doc_id").alias("keep_id"), col("text_hash").alias("keep_hash"))
    )
    return (
        digests.groupBy("digest").agg(max_key.alias("best")).select("digest", "best.*")
    )


def _descending_ranges(digests: DataFrame, num_ranges: int) -> list[Column]:
    """Build filters for descending id ranges with roughly equal row counts, with null ids last."""
    if num_ranges < 1:
        raise ValueError("At least one step is needed.")
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        quantiles and digests.agg(percentile_approx("doc_id", quantiles)).first()[0]
    )
    range_filters, remaining = [], lit(True)
    for boundary in sorted(set(boundaries or ()), reverse=True):
        range_filters.append(remaining & (col("doc_id") > boundary))
        remaining = isnull("doc_id") | (col("doc_id") <= boundary)
    return [*range_filters, remaining]
