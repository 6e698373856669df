"""Tests for per-source mixing targets and systematic sampling."""

import math
from collections import Counter
from itertools import cycle

import pyarrow as pa
import pytest

from snapmart.llm import queries
from snapmart.llm.mixing import apply_mix, plan_mix
from tests.llm.corpus import (
    to_multiset,
    make_docs,
    edge_case_rows,
    random_text,
    read_stored_rows,
    make_dataframe,
    split_words,
)


def create_weights_df(spark, rows):
    return make_dataframe(
        spark, pa.schema([("source", pa.string()), ("weight", pa.float64())]), rows
    )


def expected_targets(sizes):
    """Allocate the budget by weight, capping each source at twice its size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sorted_sources, cycle((5, 2, 1)))), {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_training_mix(plan_df, rows):
    assert to_multiset(plan_df, "doc_id", "size", "source") == to_multiset(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for row in (plan_rows := plan_df.collect()):
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = expected_targets(source_sizes)
    for row in plan_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source]
        rate = row.target / row.source_size if row.size else 0
        assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 2
        assert row.taken == row.copies * row.size


def make_skewed_rows():
    sources = cycle(["hot", "Zed", "hot", "é", None, "hot", "", "😀", "\uffff"])
    rows = [(doc_id, random_text(doc_id, 1 + doc_id % 37)) for doc_id in range(500)]
    rows += [(7, random_text(7, 8))] * 90 + [
        row for row in edge_case_rows() if row[0] != 908
    ]
    return [(*row, source) for row, source in zip(rows, sources)] + [
        (999, None, "blank")
    ]


def test_mix_meets_targets_on_skewed_input_and_is_deterministic(spark, scattered):
    rows = make_skewed_rows()
    plan_df = queries.training_mix(make_docs(scattered, rows))
    assert_training_mix(plan_df, rows)
    assert to_multiset(plan_df) == to_multiset(
        queries.training_mix(make_docs(spark, rows[::-1]))
    )


def test_excess_budget_of_capped_source_is_redistributed(spark):
    sizes = {"small": 10, "middle": 100, "large": 890, "unweighted": 200}
    docs_df = make_docs(
        spark, [(0, random_text(size, size), source) for source, size in sizes.items()]
    )
    weights_df = create_weights_df(
        spark, [("small", 6.0), ("middle", 1.0), ("large", 3.0), ("absent", 9.0)]
    )
    targets = dict(plan_mix(docs_df, weights_df).select("source", "target").collect())
    assert targets == pytest.approx(
        {"small": 20, "middle": 200, "large": 980, "unweighted": 0}
    )


def test_samples_are_evenly_spaced_and_offset_depends_on_seed(spark):
    docs_df = make_docs(
        spark, [(size, random_text(size, size), "a") for size in range(1, 41)]
    )
    offsets = set()
    for seed in range(4):
        plan_df = plan_mix(
            docs_df, create_weights_df(spark, [("a", 1.0)]), budget=0.125, seed=seed
        )
        sampled_ids = sorted(
            row.doc_id for row in plan_df.filter("copies > 0").collect()
        )
        assert (
            sampled_ids == list(range(sampled_ids[0], 41, 8)) and len(sampled_ids) == 5
        )
        offsets.add(sampled_ids[0])
    assert len(offsets) > 1


def test_apply_mix_repeats_rows_as_planned_and_preserves_columns(spark):
    docs_df = make_docs(
        spark, [*make_skewed_rows(), (1000, random_text(0, 60_000), "long")]
    )
    plan_df = queries.training_mix(docs_df)
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    sampled_rows = (row for row in plan_df.collect() for _ in range(row.copies))
    expected = [(row.doc_id, row.size, row.source) for row in sampled_rows]
    actual = [
        (row.doc_id, len(split_words(row.text)), row.source)
        for row in mixed_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_handles_empty_or_blank_input(spark, rows):
    plan_df = queries.training_mix(make_docs(spark, rows))
    assert to_multiset(plan_df, "doc_id", "target", "taken") == to_multiset(
        (row[0], 0, 0) for row in rows
    )
    assert apply_mix(make_docs(spark, rows), plan_df).collect() == []


def test_source_mix_query_meets_targets(spark, regular):
    rows = read_stored_rows(regular, "documents", "doc_id", "text", "source")
    assert_training_mix(queries.source_mix(spark, regular), rows)
