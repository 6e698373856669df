"""Test sparse joins, which shuffle only rows that may have a matching join key."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from snapmart.operators import joins
from snapmart.operators.joins import lookup_join, sift, sparse_lookup_join, without

JOIN_KEYS = ["name", "price"]
NAN = float("nan")
LEFT_ROWS = [
    ("a", 1.0),
    ("a", 1.0),
    ("a", 2.0),
    ("b", NAN),
    ("c", -0.0),
    (None, None),
    (None, 1.0),
]
RIGHT_ROWS = [
    ("a", 1.0, 1),
    ("a", 1.0, 2),
    ("b", NAN, 3),
    ("c", 0.0, 4),
    (None, None, 5),
]
LIMITS_BY_STRATEGY = {
    "broadcast": {},
    "sifted": {"BROADCAST_BYTES": 0},
    "crowded filter": {"BROADCAST_BYTES": 0, "FILTER_WORDS": 1},
    "shuffled": {"BROADCAST_BYTES": 0, "FILTER_KEYS": 0},
}


def count_row_reprs(df) -> Counter:
    return Counter(map(repr, df.collect()))


@pytest.mark.parametrize("way", LIMITS_BY_STRATEGY)
def test_each_join_strategy_matches_lookup_join(scattered, monkeypatch, way):
    for name, value in LIMITS_BY_STRATEGY[way].items():
        monkeypatch.setattr(joins, name, value)
    extra_keys = [("n", float(i)) for i in range(200)]
    left_df = scattered.createDataFrame(
        LEFT_ROWS + extra_keys, "name string, price double"
    )
    right_rows = RIGHT_ROWS + [(*key, 6) for key in extra_keys[::5]]
    right_df = scattered.createDataFrame(
        right_rows, "name string, price double, mark int"
    )
    for how in ("left", "left_anti"):
        expected = lookup_join(left_df, right_df, JOIN_KEYS, how)
        assert count_row_reprs(
            sparse_lookup_join(left_df, right_df, JOIN_KEYS, how)
        ) == count_row_reprs(expected)


def test_join_keys_of_different_types_match(scattered, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    excluded_ids = scattered.range(1, 10).select(col("id").cast("int"))
    assert [
        row.id for row in without(scattered.range(10), excluded_ids, ["id"]).collect()
    ] == [0]


def test_bloom_filter_keeps_all_matches_and_avoids_shuffling_most_unmatched_rows(
    scattered, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1024)
    candidates_df, unmatched_df = sift(
        scattered.range(100_000), scattered.range(6_000), ["id"]
    )
    min_unmatched_id, unmatched_count = unmatched_df.agg(
        F.min("id"), count("*")
    ).first()
    assert min_unmatched_id >= 6_000 and unmatched_count > 0.97 * 94_000
    assert candidates_df.count() == 100_000 - unmatched_count
    assert (
        "Exchange hashpartitioning"
        not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_sparse_lookup_join_rejects_inner_join(spark):
    with pytest.raises(ValueError, match="without a partner"):
        sparse_lookup_join(spark.range(1), spark.range(1), ["id"], "inner")
