"""A content-addressed archive of WARC records.

Payloads are deduplicated into a table bucketed by SHA-256 digest. Each record's exact header is
stored separately with its payload digest, and a join reconstructs the original records.
Payloads are shuffled once on write; on read, only the few with heavily skewed digests are
shuffled. Digests are verified on both write and read.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    raise_error,
    regexp_replace,
    regexp_substr,
    replace,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from snapmart.llm.storage import BucketedTable, write_and_reload
from snapmart.llm.warc import build_header, get_header_field, build_record
from snapmart.operators.joins import salted_lookup_join
from snapmart.session import make_folder, create_scratch_folder

# Extension fields that link a record to its page and a revisit to the original page.
PAGE_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"
# The standard WARC profile URI for a revisit with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_SCHEMA = "header binary, digest binary, revisit boolean"
_PAYLOAD_SCHEMA = "digest binary, checksum bigint, payload binary"
# A digest with fewer records than this is never worth salting.
_MIN_RECORDS_PER_LANE = 100


def _sha256(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _hex(digest: str) -> Column:
    return lower(F.hex(digest))


def _value_or_raise(value: Column, condition: Column, message: str) -> Column:
    """Return ``value`` if ``condition`` is true, else fail the job with ``message`` and the digest."""
    return when(condition, value).otherwise(
        raise_error(concat(lit(message), _hex("digest")))
    )


class ContentArchive:
    """An archive stored in ``folder``, created on first use. Concurrent writers are unsupported.

    Payloads are written before headers, so a failed write leaves no orphaned headers and can be
    retried. Adding the same records twice duplicates the records but not their payloads.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.header_folder = make_folder(spark, f"{folder}/headers")
        self.payloads = BucketedTable(
            spark, f"{folder}/payloads", _PAYLOAD_SCHEMA, "digest", buckets
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "ContentArchive":
        """Create an empty archive in the cluster's shared scratch folder."""
        return cls(spark, create_scratch_folder(spark, "archive"))

    def add_pages(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
    ) -> None:
        """Add one record for each row of ``page_id``, ``url`` and ``html``.

        The payload is the UTF-8 HTML, of any length, or empty if null. Within this batch,
        duplicate payloads of at least ``min_revisit_bytes`` produce one response, for the smallest
        id, and revisits that refer to it. Null ids sort last and the URL breaks ties. Duplicate
        rows produce duplicate records, a null URL becomes ``about:blank``, other columns are
        ignored, and empty input adds nothing. ``captured_at`` defaults to now.
        """
        payload = coalesce("html", lit("")).cast("binary").alias("payload")
        captures = pages.select(
            col("page_id").cast("long"),
            _target_uri(col("url")).alias("uri"),
            _sha256(payload).alias("digest"),
            length(payload).alias("length"),
        )
        captured_at = captured_at or datetime.now(UTC)
        headers = _page_headers(
            write_and_reload(captures), captured_at, min_revisit_bytes
        )
        self._add(headers, pages.select(payload))

    def add_records(self, records: DataFrame) -> None:
        """Add rows of ``header`` and ``payload``, as returned by ``warc.read_warc``.

        The job fails if a payload does not match its declared SHA-256 digest. A revisit is linked
        to its payload if it declares a hex-encoded SHA-256 digest.
        """
        header = col("header")
        payload = coalesce("payload", lit(b"")).alias("payload")
        is_revisit = lower(get_header_field(header, "WARC-Type")).eqNullSafe("revisit")
        digest_field = get_header_field(header, "WARC-Payload-Digest")
        declared_digest = unhex(
            regexp_substr(digest_field, lit("(?i)(?<=^sha256:)[0-9a-f]{64}$"))
        )
        digest = when(is_revisit, declared_digest).otherwise(_sha256(payload))
        headers = records.select(
            header, digest.alias("digest"), is_revisit.alias("revisit")
        )
        is_valid = isnull(declared_digest) | (declared_digest == col("digest"))
        verified = _value_or_raise(
            col("digest"), is_valid, "Not the declared payload digest: "
        )
        headers = write_and_reload(headers.withColumn("digest", verified))
        self._add(headers, records.filter(~is_revisit).select(payload))

    def _add(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Deduplicate and append new payloads, then append the headers."""
        checksum = xxhash64("payload")
        deduplicated = payloads.groupBy(_sha256(col("payload")).alias("digest")).agg(
            F.min(checksum).alias("checksum"),
            F.max(checksum).alias("other"),
            first("payload").alias("payload"),
        )
        checksums_match = col("checksum") == col("other")
        verified = _value_or_raise(
            col("checksum"), checksums_match, "Different payloads share the digest "
        )
        self.payloads.append_missing(deduplicated.withColumn("checksum", verified))
        headers.write.mode("append").parquet(self.header_folder, compression="zstd")

    def records(self) -> DataFrame:
        """Return every original ``record`` with its full ``payload`` and ``payload_digest``.

        For a revisit, these describe the referenced payload, which is null if it is not in the
        archive. Any other missing payload, or any corrupt payload, fails the job.
        """
        headers = self.spark.read.schema(_HEADER_SCHEMA).parquet(self.header_folder)
        is_revisit = col("revisit")
        stored = col("payload")
        is_intact = (_sha256(stored) == col("digest")) & (
            xxhash64(stored) == col("checksum")
        )
        payload = _value_or_raise(
            stored, is_intact | is_revisit & isnull(stored), "Lost or damaged payload: "
        )
        verified = self._with_payloads(headers).withColumn("payload", payload)
        body = when(is_revisit, lit(b"")).otherwise(stored)
        return verified.select(
            build_record(col("header"), body).alias("record"),
            "payload",
            _hex("digest").alias("payload_digest"),
        )

    def _with_payloads(self, headers: DataFrame) -> DataFrame:
        """Join headers to payloads with a bucketed join, using a salted join for hot keys.

        A digest is hot if it has more records than an average bucket; its payload is replicated
        per salt. There are fewer hot keys than buckets, which bounds the broadcast size.
        """
        payloads = self.payloads.read()
        rows_per_salt = max(
            headers.count() / self.payloads.buckets, _MIN_RECORDS_PER_LANE
        )
        salt_counts = headers.groupBy("digest").agg(
            ceil(count("*") / rows_per_salt).alias("lanes")
        )
        hot_keys = write_and_reload(
            salt_counts.filter(col("lanes") > 1).toDF("crowded", "lanes")
        )
        if hot_keys.isEmpty():
            return headers.join(payloads.hint("merge"), "digest", "left")
        is_hot_key = col("digest").eqNullSafe(col("crowded"))
        with_row_ids = headers.withColumn("number", monotonically_increasing_id())
        flagged = with_row_ids.join(broadcast(hot_keys), is_hot_key, "left")
        regular_rows = flagged.filter(isnull("lanes")).join(
            payloads.hint("merge"), "digest", "left"
        )
        salt = pmod(xxhash64("number"), "lanes") + 1
        salted_headers = flagged.filter(isnotnull("lanes")).withColumn("lane", salt)
        replicated_payloads = payloads.join(broadcast(hot_keys), is_hot_key).select(
            "crowded",
            "checksum",
            "payload",
            explode(sequence(lit(1), "lanes")).alias("lane"),
        )
        # A separate join key stops Spark from reusing the bucket partitioning for this join.
        salted_key = struct("crowded", "lane").alias("route")
        skewed_rows = salted_headers.select("*", salted_key).join(
            replicated_payloads.select(salted_key, "checksum", "payload").hint("merge"),
            "route",
            "left",
        )
        return regular_rows.unionByName(skewed_rows.select(*regular_rows.columns))


def _target_uri(url: Column) -> Column:
    """Percent-encode the URL characters that would break a header line."""
    for character in "\t\n\r ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _page_headers(
    captures: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Build a response or revisit header for each capture."""
    record_hash = sha2(
        to_json(struct("page_id", "uri", "digest", lit(str(captured_at)))), 256
    )
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    record_id = regexp_replace(record_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
    sort_key = struct(isnull("page_id"), "page_id", "uri", record_id.alias("record_id"))
    originals = (
        captures.filter(col("length") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), count("*").alias("captures"))
        .filter(col("captures") > 1)
    )
    is_revisit = coalesce(record_id != col("original.record_id"), lit(False))
    flagged = salted_lookup_join(captures, originals, ["digest"]).withColumn(
        "revisit", is_revisit
    )
    is_revisit = col("revisit")
    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("length"),
        },
    )
    warc_header = build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": col("uri"),
            "WARC-Payload-Digest": concat(lit("sha256:"), _hex("digest")),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("original.record_id")),
            "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
            "WARC-Refers-To-Date": when(is_revisit, date),
            PAGE_FIELD: col("page_id"),
            REFERS_TO_PAGE_FIELD: when(is_revisit, col("original.page_id")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header)
            + when(is_revisit, 0).otherwise(col("length")),
        },
    )
    return flagged.select(
        concat(warc_header, http_header).cast("binary").alias("header"),
        "digest",
        "revisit",
    )
