"""Tests for removing repeated passages (substring deduplication)."""

import math

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from snapmart.llm import arrays, queries, substrings
from snapmart.llm.substrings import remove_repeated_passages
from snapmart.operators import joins
from tests.compare import assert_same_table
from tests.llm.corpus import (
    to_multiset,
    reference_result,
    make_docs,
    replace_random_words,
    edge_case_rows,
    random_text,
    split_words,
)

REPORT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def expected_removals(rows, window_size):
    def enumerate_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(window_size))))

    def nulls_last_key(doc_id):
        return math.inf if doc_id is None else doc_id

    min_id_by_passage = {}
    for doc_id, text in rows:
        for _, passage in enumerate_windows(split_words(text)):
            min_id_by_passage[passage] = min(
                min_id_by_passage.get(passage, math.inf), nulls_last_key(doc_id)
            )
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, passage in enumerate_windows(words):
            if min_id_by_passage[passage] < nulls_last_key(doc_id):
                removed_positions.update(range(start, start + window_size))
        remaining_words = (
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


@pytest.mark.parametrize(
    ("window", "slice_bytes"), [(50, 2_000), (3, 10**6), (1, 10**6)]
)
def test_edge_cases_match_brute_force(scattered, monkeypatch, window, slice_bytes):
    monkeypatch.setattr(arrays, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(substrings, "_WINDOWS_PER_FOLD", 100)
    shared_passage = random_text(1, 64)
    rows = [
        (doc_id, f"{random_text(doc_id + 10, doc_id)}\n{shared_passage}")
        for doc_id in range(40)
    ]
    rows += [
        (50 + i, replace_random_words(random_text(2, 300), i, i)) for i in range(6)
    ]
    rows += [
        (60, "again " * 70),
        (61, f"{shared_passage} x {shared_passage}"),
        *edge_case_rows(),
    ]
    result_df = remove_repeated_passages(make_docs(scattered, rows), window)
    assert to_multiset(result_df, *REPORT_COLUMNS) == to_multiset(
        expected_removals(rows, window)
    )


def test_matches_brute_force_when_spans_exceed_broadcast_threshold(
    scattered, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows = [(100 + i, random_text(i % 7, 60)) for i in range(10)] + [*edge_case_rows()]
    result_df = remove_repeated_passages(make_docs(scattered, rows))
    assert to_multiset(result_df, *REPORT_COLUMNS) == to_multiset(
        expected_removals(rows, 50)
    )


def test_adjacent_windows_merge_and_first_document_keeps_internal_repeats(spark):
    rows = [
        (1, "a b c - d e f - a b c"),
        (2, "a b c d e f x a b c"),
        (3, "A b c"),
        (4, "c d e"),
    ]
    results_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(make_docs(spark, rows), 3).collect()
    }
    spans = {
        doc_id: [tuple(span) for span in row.spans]
        for doc_id, row in results_by_id.items()
    }
    assert spans == {1: [], 2: [(0, 6), (7, 10)], 3: [], 4: [(0, 3)]}
    assert results_by_id[2].text == "x"


def test_rolling_hash_is_position_independent():
    values = np.random.default_rng(0).integers(2**64, size=200, dtype=np.uint64)
    hashes = arrays.rolling_hashes(values, 50)
    single_window_hashes = [
        arrays.rolling_hashes(values[start : start + 50], 50)[0] for start in range(151)
    ]
    assert (
        hashes.tolist() == single_window_hashes
        and len(set(single_window_hashes)) == 151
    )


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
@example([[2**63 - 1, -(2**63), 0], [], [63, 127, -1]])
def test_delta_varint_runs_round_trip_in_any_order(runs):
    values = np.array(sum(runs, []), np.int64)
    counts = np.array([*map(len, runs)], np.int64)
    encoded = arrays.encode_delta_varints(values, counts)
    assert arrays.decode_delta_varints(encoded).tolist() == sum(runs, [])
    assert arrays.decode_delta_varints(encoded[::-1]).tolist() == sum(runs[::-1], [])


def test_small_deltas_encode_to_one_byte_each():
    (encoded_run,) = arrays.encode_delta_varints(
        10**12 + 20 * np.arange(100), np.array([100])
    ).to_pylist()
    assert len(encoded_run) == 6 + 99


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_input(spark, rows):
    result_df = remove_repeated_passages(make_docs(spark, rows))
    assert to_multiset(result_df, *REPORT_COLUMNS) == to_multiset(
        (doc_id, 0, 0, "") for doc_id, _ in rows
    )


def test_repeated_passages_query_matches_reference_sql(spark, regular):
    expected = reference_result("repeated_passages", regular)
    assert_same_table(queries.repeated_passages(spark, regular).toArrow(), expected)
