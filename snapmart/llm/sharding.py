"""Sharding that co-locates linked documents using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (WSDM
2013). Linked documents are first assigned round-robin in hash order. Each iteration proposes
moving them to the shard with most of their neighbours. The best moves are accepted up to quotas
that cover moves cancelling out around a cycle of shards, plus any that fit in spare capacity.
Unlinked documents skip propagation and fill the remaining capacity at the end, so shard sizes
differ by at most one row.

Every step is a join, an aggregation or a distributed ranking, so no task has to hold a whole
group. Only move counts per pair of shards are collected to the driver.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from snapmart.llm import documents
from snapmart.llm.storage import write_and_reload
from snapmart.operators.joins import lookup_join, salted_lookup_join
from snapmart.operators.ordered import with_row_number


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each duplicate to the smallest id with the same text, treating null text as empty."""
    digest = unhex(sha2(documents.text(), 256)).alias("digest")
    digests = write_and_reload(docs.select(documents.doc_id(), digest))
    canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("linked_id"))
    linked_df = salted_lookup_join(digests, canonical_ids, ["digest"])
    return linked_df.filter(col("doc_id") != col("linked_id")).select(
        "doc_id", "linked_id"
    )


def assign_shards(
    df: DataFrame,
    links: DataFrame,
    num_shards: int,
    max_iterations: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Add a ``shard`` and a consecutive ``slot`` within it (both zero-based) to each row.

    ``df`` needs a ``doc_id``, and ``links`` has ``doc_id`` and ``linked_id``. Links are undirected
    and deduplicated. Self-links and links to null or to ids missing from ``df`` are ignored. When
    rows share an id, only one is placed by its links. The others, and rows with a null id, are
    treated as unlinked. Existing ``shard`` and ``slot`` columns are replaced, and empty input
    gives empty output. Slots are ordered by a seeded hash and are deterministic across runs.
    Entire rows are sorted, so keep them narrow.
    """
    if num_shards < 1:
        raise ValueError("At least one shard is needed.")
    packed_df = df.drop("shard", "slot").select(
        documents.doc_id(), struct("*").alias("row")
    )
    sort_key = struct(
        xxhash64(lit(seed), to_json("row")), monotonically_increasing_id()
    )
    packed_df = write_and_reload(packed_df.withColumn("draw", sort_key))
    base_size, remainder = divmod(packed_df.count(), num_shards)
    capacities = [base_size + (shard < remainder) for shard in range(num_shards)]
    edges = _build_edges(links, packed_df.select("doc_id"))
    assignments = _propagate_labels(
        _assign_initial_shards(edges, num_shards, seed),
        edges,
        capacities,
        max_iterations,
    )

    linked_df = lookup_join(packed_df.drop("row"), assignments, ["doc_id"], "inner")
    representatives = linked_df.groupBy("doc_id", "shard").agg(
        F.min("draw").alias("draw")
    )
    packed_df = write_and_reload(
        packed_df.join(representatives.drop("doc_id"), "draw", "left")
    )
    unlinked_df = _fill_remaining_capacity(
        packed_df.filter(isnull("shard")).drop("shard"),
        _remaining_capacity(assignments, capacities),
    )
    sharded_df = packed_df.filter(isnotnull("shard")).unionByName(unlinked_df)
    numbered_df = with_row_number(sharded_df, ["shard"], ["draw"])
    return numbered_df.select("row.*", "shard", (col("position") - 1).alias("slot"))


def _build_edges(links: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return one edge in each direction for every linked pair of distinct, known documents."""
    endpoints = [col(name).cast("long") for name in ("doc_id", "linked_id")]
    pairs = links.filter(endpoints[0] != endpoints[1]).select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    for endpoint in ("low", "high"):
        pairs = lookup_join(pairs, doc_ids.toDF(endpoint), [endpoint], "left_semi")
    both_directions = array(
        struct(col("low").alias("doc_id"), col("high").alias("neighbour")),
        struct(col("high").alias("doc_id"), col("low").alias("neighbour")),
    )
    return write_and_reload(pairs.distinct().select(inline(both_directions)))


def _assign_initial_shards(edges: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign linked documents to shards round-robin, ordered by a seeded hash."""
    doc_ids = write_and_reload(edges.select("doc_id").distinct())
    numbered_df = with_row_number(
        doc_ids, [], [xxhash64(lit(seed), "doc_id"), "doc_id"]
    )
    shard = ((col("position") - 1) % num_shards).cast("int")
    return write_and_reload(numbered_df.select("doc_id", shard.alias("shard")))


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    capacities: Sequence[int],
    max_iterations: int,
) -> DataFrame:
    """Return the lowest-cut assignments found, stopping if two iterations in a row do no better."""
    proposals, cut_size, can_improve = _propose_moves(assignments, edges)
    best_assignments = assignments
    best_cut_size = cut_size
    stalled_iterations = 0
    for iteration in range(max_iterations):
        if not can_improve or stalled_iterations == 2:
            break
        # Neighbours that move simultaneously can just swap shards. To avoid oscillation, every
        # other iteration only allows moves to a shard that holds a neighbour with a smaller id.
        can_move = lit(True) if iteration % 2 else col("senior") < col("doc_id")
        new_assignments = _apply_moves(
            assignments, proposals.filter((col("gain") > 0) & can_move), capacities
        )
        if new_assignments is not None:
            assignments = new_assignments
            proposals, cut_size, can_improve = _propose_moves(assignments, edges)
        best_assignments, best_cut_size, stalled_iterations = (
            (assignments, cut_size, 0)
            if cut_size < best_cut_size
            else (best_assignments, best_cut_size, stalled_iterations + 1)
        )
    return best_assignments


def _propose_moves(
    assignments: DataFrame, edges: DataFrame
) -> tuple[DataFrame, int, bool]:
    """Return each document's best move, the edge cut size and whether any gain is positive."""
    neighbour_shards = lookup_join(
        edges, assignments.toDF("neighbour", "target"), ["neighbour"], "inner"
    )
    votes = neighbour_shards.groupBy("doc_id", "target").agg(
        F.count("*").alias("votes"), F.min("neighbour").alias("senior")
    )
    is_cross_shard = col("target") != col("shard")
    target_priority = struct(
        "votes", bitwise_not("senior").alias("seniority"), "senior", "target"
    )
    vote_summary = (
        votes.join(assignments, "doc_id")
        .groupBy("doc_id", "shard")
        .agg(
            F.max(when(is_cross_shard, target_priority)).alias("best"),
            F.sum(when(is_cross_shard, col("votes")).otherwise(0)).alias("cut"),
            F.sum(when(is_cross_shard, 0).otherwise(col("votes"))).alias("home"),
        )
    )
    gain = (col("best.votes") - col("home")).alias("gain")
    proposals = write_and_reload(
        vote_summary.select(
            "doc_id", "shard", "best.target", "best.senior", gain, "cut"
        )
    )
    cut_endpoints, max_gain = proposals.agg(F.sum("cut"), F.max("gain")).first()
    return proposals, (cut_endpoints or 0) // 2, (max_gain or 0) > 0


def _remaining_capacity(assignments: DataFrame, capacities: Sequence[int]) -> list[int]:
    """Return the number of free slots in each shard."""
    shard_sizes = dict(assignments.groupBy("shard").count().collect())
    return [
        capacity - shard_sizes.get(shard, 0)
        for shard, capacity in enumerate(capacities)
    ]


def compute_move_quotas(
    move_counts: Mapping[tuple[int, int], int], free_slots: Sequence[int]
) -> Counter:
    """Compute how many proposed moves per (source, target) pair fit within shard capacities.

    Traverses the graph of pending moves depth-first. Moves around a cycle cancel out. At a dead
    end, the last edge is capped by its target's free slots and frees as many in its source.
    """
    pending = defaultdict(dict)
    quotas = Counter()
    free_slots = list(free_slots)
    for (source, target), count in sorted(move_counts.items()):
        pending[source][target] = count
    for start in range(len(free_slots)):
        path = [start]
        while pending[start]:
            current = path[-1]
            target = max(pending[current], key=pending[current].get, default=None)
            if target is None:
                path.pop()
                granted = min(pending[path[-1]].pop(current), free_slots[current])
                quotas[path[-1], current] += granted
                free_slots[current] -= granted
                free_slots[path[-1]] += granted
            elif target in path:
                cycle = list(pairwise([*path[path.index(target) :], target]))
                granted = min(pending[src][dst] for src, dst in cycle)
                for src, dst in cycle:
                    quotas[src, dst] += granted
                    pending[src][dst] -= granted
                    if not pending[src][dst]:
                        del pending[src][dst]
                del path[path.index(target) + 1 :]
            else:
                path.append(target)
    return +quotas


def _apply_moves(
    assignments: DataFrame, proposals: DataFrame, capacities: Sequence[int]
) -> DataFrame | None:
    """Return assignments after the highest-gain moves within quota, or ``None`` if none fit."""
    shard_pair_cols = ["shard", "target"]
    move_counts = {
        (row[0], row[1]): row[2]
        for row in proposals.groupBy(*shard_pair_cols).count().collect()
    }
    if not (
        quotas := compute_move_quotas(
            move_counts, _remaining_capacity(assignments, capacities)
        )
    ):
        return None
    quota_records = [
        {"shard": source, "target": target, "quota": n}
        for (source, target), n in quotas.items()
    ]
    schema = "array<struct<shard int, target int, quota long>>"
    quotas_df = assignments.sparkSession.tvf.inline(
        from_json(lit(json.dumps(quota_records)), schema)
    )
    ranked_moves = with_row_number(
        proposals, shard_pair_cols, [desc("gain"), "senior", "doc_id"]
    )
    accepted_moves = ranked_moves.join(broadcast(quotas_df), shard_pair_cols).filter(
        col("position") <= col("quota")
    )
    updated_df = assignments.join(
        accepted_moves.select("doc_id", "target"), "doc_id", "left"
    )
    return write_and_reload(
        updated_df.select("doc_id", coalesce("target", "shard").alias("shard"))
    )


def _fill_remaining_capacity(df: DataFrame, free_slots: Sequence[int]) -> DataFrame:
    """Assign rows to free slots in shard order. The row count must equal the total free slots."""
    upper_bounds = list(accumulate(free_slots))

    def bisect_shards(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        lower_half = when(col("position") <= upper_bounds[mid], bisect_shards(low, mid))
        return lower_half.otherwise(bisect_shards(mid + 1, high))

    numbered_df = with_row_number(df, [], ["draw"])
    return numbered_df.withColumn(
        "shard", bisect_shards(0, len(upper_bounds) - 1)
    ).drop("position")
