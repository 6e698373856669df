"""Substring deduplication: remove passages that already occur in an earlier document.

Each fixed-size sliding window of words gets two independent Rabin-Karp hashes. One selects the
bucket that Spark groups by, and the other identifies the window within that bucket. Occurrences
outside the first document are duplicates, and are merged into maximal spans per document.

There are about as many windows as words, so they are packed into one row per bucket and batch for
the shuffle. Each batch is deduplicated map-side to avoid skew: even a passage found in a third of
all documents sends only its first occurrence per batch to its bucket, and the rest spread evenly.

The bucket count scales with the corpus, which keeps the per-window hash collision probability
at about 1e-13 regardless of corpus size.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnotnull,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from snapmart.llm import documents
from snapmart.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    encode_delta_varints,
    positions_in_runs,
    rolling_hashes,
    split_words,
    slice_text_batches,
    decode_delta_varints,
    word_hashes,
)
from snapmart.llm.storage import get_shuffle_partitions, write_and_reload
from snapmart.operators.joins import broadcast_if_small, lookup_join, sparse_lookup_join

# Text per bucket: typically under one million windows, and always under three million.
_BYTES_PER_BUCKET = 5 * 1024 * 1024
_WINDOWS_PER_FOLD = 1_000_000
# ``number`` is the document id, or the maximum long value if the id is null.
_DOCUMENT_KEY = ("number", "variant")
_WINDOW_KEY = (*_DOCUMENT_KEY, "start")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are compared without normalisation, and windows are matched against the original input.
    The first document therefore keeps every occurrence of a passage, as do all rows that share
    its id. Nothing is removed from texts shorter than the window. See
    :mod:`snapmart.llm.documents` for null ids and texts, extra columns and empty tables.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (word positions in
    ``[start, end)``) and the remaining ``text``, with its words joined by single spaces.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    non_null_id = coalesce(documents.doc_id(), lit(2**63 - 1)).alias("number")
    texts = docs.select(documents.doc_id(), non_null_id, documents.text())
    text_bytes = F.sum(octet_length("text")).alias("bytes")
    id_stats = write_and_reload(
        texts.groupBy("number").agg(count("*").alias("rows"), text_bytes)
    )
    buckets = max(
        math.ceil((id_stats.agg(F.sum("bytes")).first()[0] or 0) / _BYTES_PER_BUCKET),
        get_shuffle_partitions(docs.sparkSession),
    )
    # Only duplicate ids need a text hash to disambiguate rows. Zeros compress away in the shuffle.
    duplicate_ids = broadcast_if_small(id_stats.filter(col("rows") > 1).drop("bytes"))
    variant = when(isnotnull("rows"), xxhash64("text")).otherwise(0).alias("variant")
    texts = lookup_join(texts, duplicate_ids, ["number"]).select(
        "doc_id", "number", variant, "text"
    )

    duplicates_by_doc = _find_duplicate_windows(texts, window, buckets).groupBy(
        *_DOCUMENT_KEY
    )
    sorted_starts = duplicates_by_doc.agg(
        sort_array(collect_set("start")).alias("starts")
    )
    spans = sorted_starts.select(
        *_DOCUMENT_KEY, _merge_spans(col("starts"), window).alias("spans")
    )
    return sparse_lookup_join(texts, spans, _DOCUMENT_KEY).mapInArrow(
        _remove_spans,
        "doc_id long, n_words long, n_removed long, spans array<struct<start int, end int>>, "
        "text string",
    )


def _find_duplicate_windows(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """Return the document key and ``start`` of each window that also occurs under a smaller id."""

    def partition_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            first_occurrences, duplicates = _split_first_and_duplicates(
                _hash_windows(batch, window, buckets)
            )
            yield _pack_by_bucket(first_occurrences)
            yield _pack_by_bucket(_rebucket_by_document(duplicates, buckets))

    # Sort so that a retried task produces the same batches regardless of input row order.
    packed_df = texts.sortWithinPartitions(*_DOCUMENT_KEY).mapInArrow(
        partition_windows,
        "bucket int, hash array<long>, number binary, variant binary, start binary",
    )
    return packed_df.groupBy("bucket").applyInArrow(
        _find_bucket_duplicates, "number long, variant long, start int"
    )


def _hash_windows(batch: pa.RecordBatch, window: int, buckets: int) -> pa.Table:
    """Return the bucket, hash, document key and start of each window that fits within one text."""
    words, word_counts = split_words(batch["text"])
    window_counts = np.maximum(word_counts - window + 1, 0)
    row_indices = np.repeat(np.arange(len(batch)), window_counts)
    starts = positions_in_runs(window_counts)
    bucket_hashes, fingerprints = rolling_hashes(word_hashes(words), window)[
        :, counts_to_offsets(word_counts)[row_indices] + starts
    ]
    return pa.table(
        {
            "bucket": ((bucket_hashes >> 32) % buckets).astype(np.int32),
            "hash": fingerprints.astype(np.int64),
            "number": batch["number"].take(row_indices),
            "variant": batch["variant"].take(row_indices),
            "start": starts.astype(np.int32),
        }
    )


def _split_first_and_duplicates(windows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split windows into those with the smallest document id per (bucket, hash) and duplicates."""
    if not windows:
        return windows, windows
    hashes = windows["hash"].to_numpy()
    buckets = windows["bucket"].to_numpy()
    order = np.argsort(hashes)
    is_group_start = np.append(
        True, (np.diff(hashes[order]) != 0) | (np.diff(buckets[order]) != 0)
    )
    doc_ids = windows["number"].to_numpy()[order]
    is_duplicate = np.empty(len(windows), bool)
    is_duplicate[order] = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    return windows.filter(~is_duplicate), windows.filter(is_duplicate)


def _rebucket_by_document(duplicates: pa.Table, buckets: int) -> pa.Table:
    """Rebucket known duplicates by document id and drop their hash, which is no longer needed."""
    bucket_ids = duplicates["number"].to_numpy() % buckets
    return duplicates.drop_columns("hash").set_column(
        0, "bucket", [bucket_ids.astype(np.int32)]
    )


def _pack_by_bucket(windows: pa.Table) -> pa.RecordBatch:
    """Pack windows into one row per bucket. ``hash`` is null if the input has no hash column."""
    sorted_windows = windows.sort_by("bucket")
    buckets, counts = np.unique(sorted_windows["bucket"].to_numpy(), return_counts=True)
    hashes = pa.nulls(len(counts), pa.list_(pa.int64()))
    if "hash" in sorted_windows.column_names:
        hashes = to_list_array(sorted_windows["hash"].combine_chunks(), counts)
    encoded_keys = {
        name: encode_delta_varints(sorted_windows[name].to_numpy(), counts)
        for name in _WINDOW_KEY
    }
    return pa.record_batch({"bucket": buckets, "hash": hashes, **encoded_keys})


def _unpack_window_keys(packed: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Decode the document key and start position of every window in a packed batch."""
    doc_ids, variants, starts = (
        decode_delta_varints(packed[name]) for name in _WINDOW_KEY
    )
    return {"number": doc_ids, "variant": variants, "start": starts.astype(np.int32)}


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicates incrementally, retaining only first occurrences in memory."""
    buffer, pending_count = [], 0

    def flush_duplicates() -> list[pa.RecordBatch]:
        first_occurrences, duplicates = _split_first_and_duplicates(
            pa.concat_tables(buffer)
        )
        buffer[:] = [first_occurrences]
        return duplicates.select(_WINDOW_KEY).to_batches()

    for batch in batches:
        yield pa.record_batch(
            _unpack_window_keys(batch.filter(batch["hash"].is_null()))
        )
        candidates = batch.filter(batch["hash"].is_valid())
        bucket_ids = candidates["bucket"].take(
            pc.list_parent_indices(candidates["hash"])
        )
        buffer.append(
            pa.table(
                {
                    "bucket": bucket_ids,
                    "hash": candidates["hash"].flatten(),
                    **_unpack_window_keys(candidates),
                }
            )
        )
        pending_count += len(bucket_ids)
        if pending_count >= _WINDOWS_PER_FOLD:
            pending_count = 0
            yield from flush_duplicates()
    if pending_count:
        yield from flush_duplicates()


def _merge_spans(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into maximal spans. ``starts`` must be ascending."""

    def find_boundaries(step: int) -> Column:
        def is_boundary(start: Column, index: Column) -> Column:
            return coalesce(
                F.abs(get(starts, index + step) - start) > window, lit(True)
            )

        return F.filter(starts, is_boundary)

    def build_span(first_start: Column, last_start: Column) -> Column:
        return struct(first_start.alias("start"), (last_start + window).alias("end"))

    return zip_with(find_boundaries(-1), find_boundaries(1), build_span)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by each row's spans from its text."""
    for batch in slice_text_batches(batches):
        words, word_counts = split_words(batch["text"])
        offsets = counts_to_offsets(word_counts)
        spans = batch["spans"].flatten()
        span_counts = pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
        base_offsets = np.repeat(offsets[:-1], span_counts)
        coverage_deltas = np.zeros(len(words) + 1, np.int32)
        coverage_deltas[base_offsets + spans.field("start").to_numpy()] += 1
        coverage_deltas[base_offsets + spans.field("end").to_numpy()] -= 1
        keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
        kept_counts = np.diff(counts_to_offsets(keep_mask)[offsets])
        kept_words = to_list_array(
            words.filter(keep_mask).dictionary_decode(), kept_counts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": word_counts,
                "n_removed": word_counts - kept_counts,
                "spans": to_list_array(spans, span_counts),
                "text": pc.binary_join(kept_words, " "),
            }
        )
