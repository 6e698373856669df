"""Tests for min-max hash signatures and near-duplicate grouping."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from snapmart.llm import near_dedup, queries
from snapmart.llm.minmax import SimilarityConfig, min_max_signatures, shingle_hashes
from snapmart.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    ascii_lower,
    to_multiset,
    make_docs,
    replace_random_words,
    edge_case_rows,
    random_text,
    smallest_id,
    read_stored_rows,
    split_words,
)

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)
REPORT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text, width):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def expected_groups(rows, similarity):
    """Yield the expected report rows, grouping documents by brute-force pairwise Jaccard similarity."""
    shingle_sets = [get_shingles(text, similarity.shingle_words) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if min_size and 100 * min_size >= similarity.percent * max_size:
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 100 * overlap >= similarity.percent * (min_size + max_size - overlap):
                old_label, new_label = labels[i], labels[j]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        component_id = smallest_id(
            row[0] for row, other_label in zip(rows, labels) if other_label == label
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def make_near_duplicate_rows():
    """Build variants above and below the similarity threshold, plus a transitive chain with dissimilar ends."""
    rows = [
        (doc_id, replace_random_words(random_text(1, 120), doc_id % 6, doc_id))
        for doc_id in range(70)
    ]
    text = random_text(2, 100)
    for i in range(30):
        rows.append((100 + 7 * i % 30, text := replace_random_words(text, 2, 500 + i)))
    return rows + [(200, "two words"), (201, "TWO\n words"), (202, "two words two")]


@pytest.mark.parametrize(
    ("similarity", "block"), [(STRICT_SIMILARITY, 4), (SimilarityConfig(), 512)]
)
def test_groups_match_brute_force_for_any_block_size(scattered, similarity, block):
    rows = make_near_duplicate_rows() + edge_case_rows()
    groups_df = near_duplicate_groups(make_docs(scattered, rows), similarity, block)
    assert to_multiset(groups_df, *REPORT_COLUMNS) == to_multiset(
        expected_groups(rows, similarity)
    )


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = random_text(3, 22).split()
    below_threshold = random_text(4, 21).split()
    word_lists = [
        at_threshold,
        at_threshold[:19],
        below_threshold,
        below_threshold[:18],
    ]
    groups_df = near_duplicate_groups(
        make_docs(spark, list(enumerate(map(" ".join, word_lists)))), STRICT_SIMILARITY
    )
    assert to_multiset(groups_df, *REPORT_COLUMNS[:3]) == to_multiset(
        [(0, 20, 0), (1, 17, 0), (2, 19, 2), (3, 16, 3)]
    )


def test_large_near_duplicate_group_skips_cross_block_comparisons(spark, monkeypatch):
    monkeypatch.setattr(
        near_dedup,
        "_meetings",
        lambda block_assignments: pytest.fail("blocks had to meet"),
    )
    rows = [
        (doc_id, replace_random_words(random_text(5, 300), 1, doc_id))
        for doc_id in range(600)
    ]
    groups_df = near_duplicate_groups(
        make_docs(spark, rows), STRICT_SIMILARITY, block_documents=32
    )
    assert to_multiset(groups_df, "component_id") == {(0,): 600}


def test_min_max_similarity_estimate_is_unbiased_with_reduced_variance():
    words = random_text(6, 6).split()
    hashes, counts = shingle_hashes(
        pa.array([" ".join(words[:5]), " ".join(words[2:])]), 1
    )
    left_signature, right_signature = min_max_signatures(hashes, counts, 4000, seed=1)
    min_matches, max_matches = (left_signature == right_signature).reshape(2, -1)
    assert min_matches.mean() == pytest.approx(0.5, abs=0.03)
    assert max_matches.mean() == pytest.approx(0.5, abs=0.03)
    assert np.corrcoef(min_matches, max_matches)[0, 1] < -0.1


def test_lsh_band_count_satisfies_false_negative_bound():
    for similarity in (
        STRICT_SIMILARITY,
        SimilarityConfig(),
        SimilarityConfig(percent=100),
    ):
        band_match_probability = (similarity.percent / 100) ** similarity.band_rows
        assert (
            1 - band_match_probability
        ) ** similarity.bands <= similarity.miss_chance


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(7, 200)
    docs_df = make_docs(
        spark,
        [
            (2, text),
            (2, text),
            (3, replace_random_words(text, 1, 0)),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(2, text), (4, None), (5, "")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_input(spark, rows):
    groups_df = near_duplicate_groups(make_docs(spark, rows))
    assert to_multiset(groups_df, *REPORT_COLUMNS) == to_multiset(
        (doc_id, 0, doc_id, True) for doc_id, _ in rows
    )


def test_near_duplicates_query_matches_brute_force(spark, regular):
    rows = read_stored_rows(regular, "documents", "doc_id", "text")
    assert to_multiset(queries.near_duplicates(spark, regular)) == to_multiset(
        expected_groups(rows, STRICT_SIMILARITY)
    )
