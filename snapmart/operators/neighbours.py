"""Approximate nearest neighbour search over unit vectors, using an inverted file (IVF) index.

The n vectors are clustered into about sqrt(n) cells. Each query vector first probes its two
nearest cells, and every further pass doubles its total number of probes. A query stops early
when the gain from its last pass, extrapolated over the remaining cells, is within the tolerance
set by the requested quality. Each comparison yields candidates for both vectors, and all
returned similarities are exact.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from snapmart.operators.ranking import top_n_per_group
from snapmart.operators.vectors import from_matrix, to_matrix
from snapmart.session import materialize, materialize_with_metric

log = logging.getLogger(__name__)

INITIAL_PROBES = 2
# Returns diminish: on average, a later pass gains about this fraction of the last pass's gain.
REMAINING_GAIN_RATIO = 1 / 3
# A cell probed by more queries than this is salted and replicated across several tasks.
VISITORS_PER_TASK = 50_000
# Limits each similarity matrix within a task to 32 MB.
SCORES_PER_CHUNK = 4_000_000


def _chunk_slices(rows: int, columns: int) -> list[slice]:
    step = max(1, SCORES_PER_CHUNK // columns)
    return [slice(start, start + step) for start in range(0, rows, step)]


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of up to ``count`` top scores per row, highest score first."""
    count = min(count, scores.shape[1])
    top_indices = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    order = np.argsort(
        -np.take_along_axis(scores, top_indices, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(top_indices, order, axis=1)


@dataclass(frozen=True)
class _Cells:
    """IVF centroids. An oversized cluster is split into several cells that share its centroid."""

    centres: np.ndarray
    splits: np.ndarray

    def __len__(self) -> int:
        return int(self.splits.sum())

    def nearest(self, spark: SparkSession, count: int, skip: int = 0) -> Column:
        """Return the ``count`` cells nearest to each row's vector, omitting the first ``skip``.

        A hash of the row's id breaks ties between cells of the same cluster.
        """
        broadcast_cells = spark.sparkContext.broadcast((self.centres, self.splits))

        @arrow_udf("array<bigint>")
        def rank_cells(vectors: pa.Array, hashes: pa.Array) -> pa.Array:
            centres, splits = broadcast_cells.value
            cluster_ids = np.repeat(np.arange(len(centres)), splits)
            matrix = to_matrix(vectors)
            row_hashes = hashes.to_numpy()[:, None]
            results = []
            for chunk in _chunk_slices(len(matrix), len(cluster_ids)):
                scores = matrix[chunk] @ centres.T - (centres**2).sum(axis=1) / 2
                tiebreak = (row_hashes[chunk] + np.arange(len(cluster_ids))) % splits[
                    cluster_ids
                ]
                results.append(
                    _top_k_indices(scores[:, cluster_ids] - 1e-12 * tiebreak, count)[
                        :, skip:
                    ]
                )
            return from_matrix(np.concatenate(results))

        return rank_cells("vector", F.hash("id").cast("long"))


def _train_cells(vectors: DataFrame, count: int) -> _Cells:
    num_clusters = math.isqrt(count) + 1
    kmeans = KMeans(k=num_clusters, initMode="random", maxIter=4, seed=0)
    model = kmeans.fit(vectors.select(array_to_vector("vector").alias("features")))
    centres = np.array(model.clusterCenters())
    nearest_cluster = _Cells(centres, np.ones(len(centres), dtype=int)).nearest(
        vectors.sparkSession, 1
    )[0]
    splits = np.zeros(len(centres), dtype=int)
    for cluster, size in vectors.groupBy(nearest_cluster).count().collect():
        splits[cluster] = math.ceil(size / (2 * count / num_clusters))
    return _Cells(centres, splits)


def _visit(visitors: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Probe the cells in each query's ``route`` and return top-``k`` candidates for both sides."""
    probes = visitors.select("id", "vector", explode("route").alias("cell"))
    # One row per cell, so this broadcast is smaller than the centroid broadcast.
    salt_counts = broadcast(
        probes.groupBy("cell").agg(
            ceil(F.count("*") / VISITORS_PER_TASK).alias("lanes")
        )
    )
    salt = pmod(xxhash64("id"), "lanes") + 1
    all_salts = sequence(lit(1), "lanes")
    salted_probes = probes.join(salt_counts, "cell").withColumn("lane", salt)
    replicated_members = members.join(salt_counts, "cell").select(
        col("id").alias("peer_id"),
        col("vector").alias("peer_vector"),
        col("cell").alias("peer_cell"),
        explode(all_salts).alias("peer_lane"),
    )

    def select_top_pairs(
        scores: np.ndarray, ids: pa.ChunkedArray, peer_ids: pa.ChunkedArray
    ) -> pa.Table:
        # Take k + 1, since a vector can match itself.
        top_indices = _top_k_indices(scores, k + 1)
        rows = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
        columns = [
            ids.take(rows),
            peer_ids.take(top_indices.ravel()),
            scores[rows, top_indices.ravel()],
        ]
        return pa.table(columns, ["id", "peer_id", "similarity"])

    def score_cell(queries: pa.Table, peers: pa.Table) -> pa.Table:
        queries = queries.sort_by("id")
        peers = peers.sort_by("peer_id")
        ids, peer_ids = queries["id"], peers["peer_id"]
        results = [
            pa.table(
                [ids[:0], peer_ids[:0], np.zeros(0)], ["id", "peer_id", "similarity"]
            )
        ]
        if queries and peers:
            query_matrix = to_matrix(queries["vector"])
            peer_matrix = to_matrix(peers["peer_vector"])
            for chunk in _chunk_slices(len(query_matrix), len(peer_matrix)):
                scores = query_matrix[chunk] @ peer_matrix.T
                results.append(select_top_pairs(scores, ids[chunk], peer_ids))
                results.append(select_top_pairs(scores.T, peer_ids, ids[chunk]))
        return pa.concat_tables(results)

    id_type = visitors.schema["id"].dataType.simpleString()
    cogrouped = salted_probes.groupBy("cell", "lane").cogroup(
        replicated_members.groupBy("peer_cell", "peer_lane")
    )
    schema = f"id {id_type}, peer_id {id_type}, similarity double"
    return cogrouped.applyInArrow(score_cell, schema).filter(
        col("id") != col("peer_id")
    )


def nearest_neighbours(
    df: DataFrame, key: str, vector_col: str, k: int, quality: float = 0.9
) -> DataFrame:
    """Return up to ``k`` neighbours per ``key``, with ``position``, ``peer_id`` and ``similarity``.

    Similarity is the inner product. ``quality`` is the target fraction of the true neighbours'
    total similarity. ``df`` is scanned several times, so it should be materialized.
    """
    spark = df.sparkSession
    vectors = df.select(col(key).alias("id"), col(vector_col).alias("vector"))
    top_k = vectors.limit(0).selectExpr(
        "id", "0L AS position", "id AS peer_id", "0D AS similarity"
    )
    num_queries = vectors.count()
    if num_queries:
        cells = _train_cells(vectors, num_queries)
        members = materialize(vectors.withColumn("cell", cells.nearest(spark, 1)[0]))
    queries = vectors.withColumn("before", lit(None).cast("double"))
    num_probed = 0
    while num_queries:
        probe_limit = min(2 * num_probed or INITIAL_PROBES, len(cells))
        log.info(
            "%d vectors visit %d more of %d cells",
            num_queries,
            probe_limit - num_probed,
            len(cells),
        )
        routed = materialize(
            queries.withColumn("route", cells.nearest(spark, probe_limit, num_probed))
        )
        candidates = top_k.drop("position").unionByName(_visit(routed, members, k))
        pairs = candidates.groupBy("id", "peer_id").agg(
            F.max("similarity").alias("similarity")
        )
        top_k = materialize(
            top_n_per_group(pairs, ["id"], [desc("similarity"), "peer_id"], k)
        )
        num_probed = probe_limit
        if num_probed == len(cells):
            break
        unconverged = _filter_unconverged_queries(
            routed,
            top_k,
            k,
            REMAINING_GAIN_RATIO * math.log2(len(cells) / num_probed),
            quality,
        )
        queries, num_queries = materialize_with_metric(unconverged, F.count("*"))
    return top_k.select(col("id").alias(key), "position", "peer_id", "similarity")


def _filter_unconverged_queries(
    queries: DataFrame, top_k: DataFrame, k: int, gain_factor: float, quality: float
) -> DataFrame:
    """Keep queries with too few neighbours, or whose projected gain is unknown or above tolerance.

    The projected gain is ``gain_factor`` times the gain from the last pass.
    """
    total = col("total")
    totals = top_k.groupBy("id").agg(
        when(F.count("*") == k, F.sum("similarity")).alias("total")
    )
    is_converged = gain_factor * (total - col("before")) <= (1 - quality) * F.abs(total)
    unconverged = queries.join(totals, "id", "left").filter(
        ~coalesce(is_converged, lit(False))
    )
    return unconverged.select("id", "vector", total.alias("before"))
