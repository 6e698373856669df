"""Compare generic operators with window functions and brute force on skewed and null keys."""

import math
import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    explode,
    lag,
    lead,
    row_number,
    struct,
    to_json,
    when,
)

from snapmart.operators import neighbours, ranking
from snapmart.operators.asof import greatest_as_of, nearest_in_time
from snapmart.operators.components import connected_components
from snapmart.operators.joins import (
    attach_attributes,
    attach_current_version,
    lookup_join,
)
from snapmart.operators.ordered import (
    with_skew_aware_row_number,
    with_lag_and_lead,
    with_row_number,
    with_running_aggregates,
)
from snapmart.operators.vectors import from_matrix, gram_matrix
from snapmart.session import materialize
from tests.compare import assert_same_rows, collect_column, collect_rows
from tests.market import at, create_df


@pytest.fixture(scope="module")
def readings(scattered):
    """Build skewed data where the hot key (half the rows) and null each span several partitions."""
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 5 + list("abcde")
    rows = [
        (
            rng.choice(keys),
            row_id,
            rng.choice([None, None, math.nan, *map(float, range(-3, 9))]),
        )
        for row_id in range(600)
    ]
    return create_df(
        scattered, [*rows, ("single", 600, 1.0)], "key string, id bigint, value double"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_number_matches_window_function(readings, keys):
    order = [desc_nulls_last("value"), "id"]
    window = Window.partitionBy(*keys)
    assert_same_rows(
        with_row_number(readings, keys, order, size="size"),
        readings.select(
            "*", row_number().over(window.orderBy(*order)), F.count("*").over(window)
        ),
    )


def test_skew_aware_row_number_matches_window_function(readings):
    order = [desc_nulls_last("value"), "id"]
    expected = readings.select(
        "*", row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    assert_same_rows(with_skew_aware_row_number(readings, ["key"], order), expected)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(readings, keys, inclusive):
    sparse_id = when(col("id") % 97 == 0, col("id"))
    value_id_struct = struct("value", "id")
    aggregates = {
        "sum": ("sum", sparse_id),
        "max": ("max", "value"),
        "min": ("min", value_id_struct),
    }
    frame_end = Window.currentRow if inclusive else -1
    window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    window_exprs = (
        getattr(F, func_name)(column).over(window)
        for func_name, column in aggregates.values()
    )
    row_json = to_json(struct("*"))
    expected = readings.select("*", *window_exprs).toDF(*readings.columns, *aggregates)
    actual = with_running_aggregates(readings, keys, ["id"], inclusive, **aggregates)
    assert_same_rows(actual.select(row_json), expected.select(row_json))


def test_lag_and_lead_match_window_functions(readings):
    window = Window.partitionBy("key").orderBy("id")
    assert_same_rows(
        with_lag_and_lead(readings, ["key"], ["id"], "value", "before", "after"),
        readings.select("*", lag("value").over(window), lead("value").over(window)),
    )


@pytest.mark.parametrize(
    ("per_page", "page"), [(100, 1), (7, 3), (1000, 2), (900, 3), (50, 999)]
)
def test_get_page_returns_slice_of_sorted_rows(scattered, per_page, page):
    actual = ranking.get_page(scattered.range(2500), [desc("id")], per_page, page)
    sorted_rows = [(2500 - position, position) for position in range(1, 2501)]
    assert_same_rows(actual, sorted_rows[(page - 1) * per_page : page * per_page])


def test_get_page_rejects_page_zero(spark):
    with pytest.raises(ValueError):
        ranking.get_page(spark.range(5), ["id"], per_page=5, page=0)


@pytest.mark.parametrize("partitions", [1, 3])
def test_latest_per_day_breaks_ties_regardless_of_partitioning(spark, partitions):
    noon = at("03-01 12:00")
    rows = [
        ("a", at("03-01 11:00"), 9.0, 9),
        ("a", noon, None, 5),
        ("a", noon, 0.75, None),
    ]
    rows += [("a", noon, 0.5, 7), (None, noon, 1.0, 1), (None, noon, math.nan, 0)]
    df = create_df(spark, rows, "key string, ts timestamp, price double, rank bigint")
    latest = ranking.latest_per_day(df.repartition(partitions), ["key"], "ts")
    expected = [("a", 0.75, None), (None, math.nan, 0)]
    assert_same_rows(latest.select("key", "price", "rank"), expected)


def test_only_lookup_join_matches_null_keys(spark):
    fact = create_df(spark, [("a",), ("b",), (None,)], "key string")
    dim = create_df(spark, [("a", 1), ("a", 2), (None, 3)], "key string, n bigint")
    history = dim.withColumn("is_current", col("n") > 1)
    assert_same_rows(
        lookup_join(fact, dim, ["key"]), [("a", 1), ("a", 2), ("b", None), (None, 3)]
    )
    assert_same_rows(attach_attributes(fact, dim, "key"), [("a", 1), ("a", 2)])
    current = attach_current_version(fact, history, "key")
    assert_same_rows(current, [("a", 2), ("b", None), (None, None)])


def _make_timestamped_rows(rng: random.Random, count: int) -> list[tuple]:
    start = at("03-01 00:00")
    keys = ["hot", "hot", "hot", "a", "b", None]
    return [
        (rng.choice(keys), start + timedelta(minutes=20 * rng.randrange(150)), row_id)
        for row_id in range(count)
    ]


def test_as_of_join_matches_brute_force(scattered):
    rng = random.Random(2)
    probes = [*_make_timestamped_rows(rng, 150), ("hot", None, 150)]
    observations = [*_make_timestamped_rows(rng, 200), ("a", None, 999)]
    joined = greatest_as_of(
        create_df(scattered, probes, "key string, ts timestamp, probe bigint"),
        create_df(scattered, observations, "key string, ts timestamp, value bigint"),
        ["key"],
        "ts",
        "value",
    )

    def get_max_as_of(key, ts):
        values = (
            v for k, t, v in observations if key and ts and t and k == key and t <= ts
        )
        return max(values, default=None)

    expected = [(probe, get_max_as_of(key, ts)) for key, ts, probe in probes]
    assert_same_rows(joined.select("probe", "value"), expected)


def test_nearest_in_time_matches_brute_force(scattered):
    rng = random.Random(3)
    tolerance = timedelta(hours=1)
    probes = _make_timestamped_rows(rng, 150)
    observations = _make_timestamped_rows(rng, 100)
    joined = nearest_in_time(
        create_df(scattered, probes, "key string, target timestamp, probe bigint"),
        create_df(scattered, observations, "key string, ts timestamp, value bigint"),
        ["key"],
        "target",
        "ts",
        tolerance,
        [col("value")],
    )
    expected = []
    for key, target, probe in probes:
        candidates = [
            (abs(t - target), t, v) for k, t, v in observations if key and k == key
        ]
        if candidates and min(candidates)[0] <= tolerance:
            expected.append((probe, min(candidates)[2]))
    assert_same_rows(joined.select("probe", "value"), expected)


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(4).sample(range(1000, 1200), 200)
    rows = [
        (node, index + offset) for index, node in enumerate(chain) for offset in (0, 1)
    ]
    rows += [(node, -1) for node in range(300)]
    rows += [(500, None), (501, None), (None, -1), (None, 5), (502, -2), (502, -2)]
    components = connected_components(
        create_df(spark, rows, "node bigint, tag bigint"), "node", ["tag"]
    )
    expected = [(node, 1000) for node in chain] + [(node, 0) for node in range(300)]
    assert_same_rows(components, expected + [(node, node) for node in (500, 501, 502)])


def _create_vectors_df(spark, matrix: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(matrix.tolist())), "id bigint, v array<double>"
    )


def test_gram_matrix_matches_numpy(spark):
    matrix = np.random.default_rng(5).normal(size=(50, 4))
    np.testing.assert_allclose(
        gram_matrix(_create_vectors_df(spark, matrix), "v", 4), matrix.T @ matrix
    )


def test_nearest_neighbours_are_near_optimal_for_random_vectors_with_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "VISITORS_PER_TASK", 150)
    matrix = np.random.default_rng(6).normal(size=(1500, 40))
    matrix[:500] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbour_rows = collect_rows(
        neighbours.nearest_neighbours(_create_vectors_df(spark, matrix), "id", "v", 5)
    )
    exact_scores = matrix @ matrix.T - 9 * np.eye(len(matrix))
    assert (
        len({(key, neighbour_id) for key, _, neighbour_id, _ in neighbour_rows})
        == len(neighbour_rows)
        == 5 * len(matrix)
    )
    assert all(
        math.isclose(score, exact_scores[key, neighbour_id])
        for key, _, neighbour_id, score in neighbour_rows
    )
    unique_vector_score_sum = sum(
        score for key, _, _, score in neighbour_rows if key >= 500
    )
    assert unique_vector_score_sum > 0.9 * np.sort(exact_scores[500:])[:, -5:].sum()


def test_nearest_neighbours_of_unclustered_vectors_are_near_optimal_with_few_comparisons(
    spark, monkeypatch
):
    num_vectors = 16_000
    original_visit = neighbours._visit
    comparison_counts = []

    def visit_spy(query_vectors, cell_members, k):
        probed_cells = query_vectors.select(explode("route").alias("cell"))
        cell_sizes = probed_cells.join(cell_members.groupBy("cell").count(), "cell")
        comparison_counts.append(cell_sizes.agg(F.sum("count")).first()[0])
        return original_visit(query_vectors, cell_members, k)

    monkeypatch.setattr(neighbours, "_visit", visit_spy)
    matrix = np.random.default_rng(5).normal(size=(num_vectors, 100))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        pa.table({"id": np.arange(num_vectors), "v": from_matrix(matrix)})
    )
    neighbours_df = neighbours.nearest_neighbours(
        materialize(vectors), "id", "v", 5
    ).filter("id < 1000")
    optimal_score_sum = np.partition(matrix[:1000] @ matrix.T, -6)[:, -6:].sum() - 1000
    assert sum(collect_column(neighbours_df, "similarity")) > 0.9 * optimal_score_sum
    assert sum(comparison_counts) < 0.06 * num_vectors**2


@pytest.mark.parametrize("count", [1, 2, 5])
def test_nearest_neighbours_returns_all_pairs_for_small_inputs(spark, count):
    neighbours_df = neighbours.nearest_neighbours(
        _create_vectors_df(spark, np.eye(count)), "id", "v", 5
    )
    assert collect_column(neighbours_df, "id") == sorted(
        list(range(count)) * (count - 1)
    )
