"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number
of iterations grows logarithmically with path length, and the edge count never increases.
Each step is an aggregation and a salted join, so no task has to gather all of a node's neighbours.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    posexplode,
    when,
)

from snapmart.operators.joins import salted_lookup_join
from snapmart.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined = salted_lookup_join(edges, min_neighbours, ["low"])
    return materialize(joined.select("high", coalesce("least", "low").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = salted_lookup_join(edges, min_neighbours, ["high"])
    return materialize(
        joined.select(new_high.alias("high"), col("least").alias("low")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges from ``high`` to a smaller ``low`` node as a star forest, preserving connectivity.

    In the result, every node except its component's minimum has exactly one edge, to that minimum.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def connected_components(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Label each non-null node in ``node_col`` with its component's minimum node, as ``group_id``.

    Two nodes are connected if they have rows with the same values in ``keys``, none of them null.
    The smallest node with those values is their hub. Only hubs that share a node take part in
    the iterations; every other node then inherits the component of its smallest hub.
    """
    rows = materialize(
        df.filter(isnotnull(node_col)).select(node_col, *keys).distinct()
    )
    hubs = (
        rows.dropna(subset=list(keys)).groupBy(*keys).agg(F.min(node_col).alias("hub"))
    )
    hub = coalesce("hub", node_col).alias("high")
    node_hubs = materialize(salted_lookup_join(rows, hubs, keys).select(node_col, hub))
    min_hubs = materialize(node_hubs.groupBy(node_col).agg(F.min("high").alias("low")))
    hub_edges = salted_lookup_join(node_hubs, min_hubs, [node_col]).filter(
        col("high") != col("low")
    )
    node_roots = salted_lookup_join(
        min_hubs.withColumnRenamed("low", "high"),
        contract_to_stars(hub_edges),
        ["high"],
    )
    return node_roots.select(node_col, coalesce("low", "high").alias("group_id"))
