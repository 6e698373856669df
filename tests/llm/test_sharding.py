"""Tests for shard assignment by balanced label propagation."""

import random
import zlib
from collections import defaultdict
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapmart.llm import queries
from snapmart.llm.sharding import (
    assign_shards,
    link_exact_duplicates,
    compute_move_quotas,
)
from tests.llm.corpus import (
    to_multiset,
    make_docs,
    edge_case_rows,
    read_stored_rows,
    make_dataframe,
)


def create_links_df(spark, pairs):
    return make_dataframe(
        spark, pa.schema([("doc_id", pa.int64()), ("linked_id", pa.int64())]), pairs
    )


def validate_and_get_shards(assignments, n_shards):
    """Assert that shards are balanced and slots are contiguous, then return the shard for each doc_id."""
    slots = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert sum(map(len, slots)) == len(assignments)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    return {row.doc_id: row.shard for row in assignments}


def test_move_quotas_use_cycles_and_capacity_freed_by_outgoing_moves():
    requested_moves = {(0, 1): 5, (1, 2): 4, (2, 0): 3, (3, 0): 9}
    assert compute_move_quotas(requested_moves, [0, 0, 0, 0]) == {
        (0, 1): 3,
        (1, 2): 3,
        (2, 0): 3,
    }
    assert compute_move_quotas(requested_moves, [0, 0, 7, 0]) == {
        (0, 1): 4,
        (1, 2): 4,
        (2, 0): 3,
        (3, 0): 1,
    }


@settings(database=None, deadline=None)
@given(
    st.dictionaries(
        st.sampled_from(list(permutations(range(5), 2))), st.integers(1, 9)
    ),
    st.lists(st.integers(0, 5), min_size=5, max_size=5),
)
def test_move_quotas_neither_exceed_nor_waste_capacity(requested_moves, free_capacity):
    quotas = compute_move_quotas(requested_moves, free_capacity)
    for (source, target), quota in quotas.items():
        assert quota <= requested_moves[source, target]
        free_capacity[source] += quota
        free_capacity[target] -= quota
    assert min(free_capacity) >= 0
    assert all(
        free_capacity[move[1]] == 0
        for move in requested_moves
        if quotas[move] < requested_moves[move]
    )


def test_swaps_reduce_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(0)
    docs_df = make_docs(spark, [(doc_id, "") for doc_id in range(240)])
    edges = [
        (doc_id, doc_id % 4 + 4 * rng.randrange(60))
        for doc_id in range(240)
        for _ in range(8)
    ]
    edges += [(rng.randrange(240), rng.randrange(240)) for _ in range(60)]

    def count_cut_edges(passes):
        assignments = assign_shards(
            docs_df, create_links_df(spark, edges), 4, passes
        ).collect()
        shard_by_id = validate_and_get_shards(assignments, 4)
        return sum(
            shard_by_id[doc_id] != shard_by_id[linked_id] for doc_id, linked_id in edges
        )

    assert count_cut_edges(passes=8) < 0.3 * count_cut_edges(passes=0)


def test_oversized_group_fills_one_shard_and_assignment_is_deterministic(
    spark, scattered
):
    rows = [
        (doc_id, "hot" if doc_id < 60 else f"text {doc_id}") for doc_id in range(160)
    ]
    rows += edge_case_rows()

    def collect_assignments(session, input_rows):
        docs_df = make_docs(session, input_rows)
        return assign_shards(docs_df, link_exact_duplicates(docs_df), 5).collect()

    assignments = collect_assignments(scattered, rows)
    assert to_multiset((row.doc_id, row.text) for row in assignments) == to_multiset(
        rows
    )
    shard_by_id = validate_and_get_shards(assignments, 5)
    assert (
        sum(shard_by_id[doc_id] == shard_by_id[0] for doc_id in range(60))
        >= len(rows) // 5 - 2
    )
    assert to_multiset(assignments) == to_multiset(
        collect_assignments(spark, rows[::-1])
    )


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards_and_invalid_links(spark, count):
    docs_df = make_docs(spark, [(doc_id, None) for doc_id in range(count)])
    links_df = create_links_df(spark, [(0, 0), (0, None), (None, 1), (1, 77), (77, 78)])
    assignments = assign_shards(docs_df, links_df, 8).collect()
    assert len(validate_and_get_shards(assignments, 8)) == count


def test_balanced_shards_query_colocates_exact_duplicates(spark, regular):
    rows = read_stored_rows(regular, "documents", "doc_id", "text")
    assignments = queries.balanced_shards(spark, regular).collect()
    assert to_multiset(
        (*row[:4], row.grown_shard) for row in assignments
    ) == to_multiset(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in rows
    )
    shard_by_id = validate_and_get_shards(assignments, 8)
    shards_by_text = defaultdict(set)
    for doc_id, text in rows:
        shards_by_text[text].add(shard_by_id[doc_id])
    assert len(shards_by_text) < len(rows) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
