"""Tests for exact deduplication with the digest index."""

import hashlib

import pytest

from snapmart.llm import queries
from snapmart.llm.exact_dedup import DigestIndex
from tests.compare import assert_same_table
from tests.llm.corpus import (
    ascii_lower,
    to_multiset,
    reference_result,
    make_docs,
    edge_case_rows,
)

REPORT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def expected_report(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if ascii_lower(other_text) == ascii_lower(text)
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256(ascii_lower(text).encode()).hexdigest()
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, digest


@pytest.mark.parametrize("steps", [1, 3])
def test_edge_cases_match_brute_force_for_any_step_count(scattered, steps):
    rows = edge_case_rows() + [
        (doc_id, "Hot" if doc_id % 2 else "hOT") for doc_id in range(40)
    ]
    report_df = DigestIndex.scratch(scattered).add(make_docs(scattered, rows), steps)
    assert to_multiset(report_df, *REPORT_COLUMNS) == to_multiset(expected_report(rows))


def test_index_persists_and_add_is_idempotent(spark, tmp_path):
    DigestIndex(spark, str(tmp_path), buckets=3).add(
        make_docs(spark, [(1, "old"), (2, "OLD")])
    )
    reopened = DigestIndex(spark, str(tmp_path), buckets=5)
    spark.sql(f"DROP TABLE {reopened.table.name}")
    reopened = DigestIndex(spark, str(tmp_path))
    batch_df = make_docs(spark, [(7, "Old"), (8, "new")])
    for _ in range(2):
        assert to_multiset(reopened.add(batch_df), *REPORT_COLUMNS[:4]) == to_multiset(
            [(7, 2, 1, False), (8, 8, 1, True)]
        )
    assert (reopened.table.buckets, reopened.table.read().count()) == (3, 2)


def test_compacted_index_has_one_file_per_bucket_and_is_not_shuffled_in_joins(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    index.add(
        make_docs(spark, [(doc_id, f"text {doc_id}") for doc_id in range(90)]), steps=3
    )
    compacted_df = index.compacted(str(tmp_path / "compact"), buckets=4).table.read()
    assert to_multiset(compacted_df, "keep_id") == to_multiset(
        (doc_id,) for doc_id in range(90)
    )
    assert (len(index.table.read().inputFiles()), len(compacted_df.inputFiles())) == (
        6,
        4,
    )
    probe_df = spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    unmatched_df = probe_df.join(compacted_df.hint("merge"), "digest", "left_anti")
    plan = unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_deduplicate_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (3, "b"),
        (3, "b"),
        (4, "c"),
        (4, "C"),
        (None, "d"),
        (5, None),
    ]
    docs_df = make_docs(spark, rows)
    deduplicated_df = DigestIndex.scratch(spark).deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [
        (row.doc_id, ascii_lower(row.text), row.kept)
        for row in deduplicated_df.collect()
    ]
    expected = [(2, "a"), (3, "b"), (4, "c"), (None, "d"), (5, "")]
    assert to_multiset(actual) == to_multiset((*row, "kept") for row in expected)


def test_empty_input_returns_empty_report(spark):
    assert DigestIndex.scratch(spark).add(make_docs(spark, []), steps=2).collect() == []


def test_exact_duplicates_query_matches_reference_sql(spark, regular):
    expected = reference_result("exact_duplicates", regular)
    assert_same_table(queries.exact_duplicates(spark, regular).toArrow(), expected)
