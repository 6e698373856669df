"""Near-duplicate detection using LSH on min-max signatures, with exact Jaccard verification.

1. Exact duplicates are collapsed into one node. Nodes that match on a band share a bucket.
2. Nodes that share any bucket are partitioned into size-bounded blocks, co-locating neighbors.
   Each task verifies the edges within a block and the edges to the hub (the smallest node id) of
   each of its buckets. This connects a near-duplicate group of any size in linear time.
3. A bucket that still spans multiple blocks and components may contain more edges. Its nodes are
   repartitioned into blocks by component, and two blocks are compared only if they have nodes
   from different components in the same bucket.

Buckets are never truncated, candidate pairs are never materialized as rows, and a task holds at
most two blocks, or one block and its hubs. The last step is still quadratic in bucket size when
the members are similar enough to share a bucket but fall below the similarity threshold.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from snapmart.llm import documents
from snapmart.llm.arrays import slice_text_batches
from snapmart.llm.minmax import SimilarityConfig, join_similar, sign
from snapmart.llm.storage import write_and_reload
from snapmart.operators.components import contract_to_stars
from snapmart.operators.joins import broadcast_if_small, lookup_join
from snapmart.operators.ordered import with_running_aggregates

DOCUMENTS_PER_BLOCK = 512
# Nominal document size. Longer texts count as multiple documents when sizing blocks.
_DOCUMENT_BYTES = 4096


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. The similarity threshold is inclusive. Null texts and texts without words never
    match. See :mod:`snapmart.llm.documents` for the handling of null ids, duplicate rows, extra
    columns and empty input. Block size affects performance but not the result.
    """
    signatures = _compute_signatures(docs, similarity)
    sort_key = struct(isnull("doc_id"), *documents.DOCUMENT_KEY)
    nodes = write_and_reload(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("row").alias("node"),
            F.min(sort_key).alias("first"),
            *(any_value(name).alias(name) for name in ("buckets", "n_bytes")),
        )
    )
    members = nodes.select("digest", "first", col("node").alias("component"))
    for edges in _run_link_passes(docs, nodes, similarity, block_documents):
        members = _relabel_components(members, edges)
    members = write_and_reload(members)
    canonical_docs = members.groupBy("component").agg(F.min("first").alias("first"))
    canonical_by_digest = lookup_join(
        members.drop("first"), canonical_docs, ["component"]
    )
    canonical_key = coalesce("first", sort_key)
    return lookup_join(signatures, canonical_by_digest, ["digest"]).select(
        "doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each group from :func:`near_duplicate_groups`."""
    return documents.select_kept_documents(
        docs, near_duplicate_groups(docs, similarity)
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            columns = {name: batch[name] for name in documents.DOCUMENT_KEY}
            columns["n_bytes"] = pc.binary_length(batch["text"])
            yield pa.record_batch(columns | sign(batch["text"], similarity))

    signatures = docs.select(*documents.key(), documents.text()).mapInArrow(
        compute_batch_signatures,
        "doc_id long, text_hash long, n_bytes int, digest binary, n_shingles long, "
        "buckets array<long>",
    )
    return write_and_reload(signatures.withColumn("row", monotonically_increasing_id()))


def _run_link_passes(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
) -> list[DataFrame]:
    """Return each pass's edges as star graphs. The second pass merges components from the first."""
    memberships = nodes.select("node", "n_bytes", explode("buckets").alias("bucket"))
    hubs = memberships.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("nodes")
    )
    memberships = write_and_reload(
        lookup_join(
            memberships,
            hubs.filter(col("nodes") > 1).drop("nodes"),
            ["bucket"],
            "inner",
        )
    )
    blocks = _assign_blocks(
        memberships.withColumn("component", col("node")), block_documents
    )
    candidates = write_and_reload(
        nodes.join(blocks, "node", "left_semi").select("node", "first", "buckets")
    )
    texts = _fetch_candidate_texts(docs, candidates)

    def find_verified_edges(tiles: DataFrame) -> DataFrame:
        tile_docs = lookup_join(
            tiles, candidates.drop("first").join(texts, "node"), ["node"], "inner"
        )
        by_tile = tile_docs.drop("node").groupBy("tile")
        edges = by_tile.applyInArrow(
            lambda t: join_similar(t, similarity), "high long, low long"
        )
        return contract_to_stars(edges)

    non_hubs = write_and_reload(
        memberships.filter(col("node") != col("hub")).join(blocks, "node")
    )
    block_nodes = non_hubs.select(
        "block", explode(array("node", "hub")).alias("node")
    ).distinct()
    first_edges = find_verified_edges(
        block_nodes.withColumns({"tile": col("block"), "component": col("node")})
    )

    unresolved = _filter_unresolved_buckets(_relabel_components(non_hubs, first_edges))
    if unresolved.isEmpty():
        return [first_edges]
    blocks = _assign_blocks(unresolved, block_documents)
    block_pairs = _meetings(unresolved.select("node", "bucket").join(blocks, "node"))
    paired_nodes = lookup_join(
        blocks.join(candidates, "node"), block_pairs, ["block"], "inner"
    )
    tile_key = struct(least("block", "other"), greatest("block", "other")).alias("tile")
    tile_nodes = paired_nodes.filter(arrays_overlap("buckets", "shared"))
    return [
        first_edges,
        find_verified_edges(tile_nodes.select(tile_key, "block", "node", "component")),
    ]


def _relabel_components(rows: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Replace each ``component`` label with its root in ``star_edges``, if it has one."""
    joined = lookup_join(
        rows, star_edges.select(col("high").alias("component"), "low"), ["component"]
    )
    return joined.withColumn("component", coalesce("low", "component")).drop("low")


def _assign_blocks(memberships: DataFrame, block_documents: int) -> DataFrame:
    """Partition nodes into blocks, co-locating those with the same hub and component."""
    weight = greatest(F.max("n_bytes"), lit(_DOCUMENT_BYTES)).alias("weight")
    nodes = write_and_reload(
        memberships.groupBy("node", "component").agg(F.min("hub").alias("hub"), weight)
    )
    running_totals = with_running_aggregates(
        nodes, [], ["hub", "component", "node"], filled=("sum", "weight")
    )
    block = floor((col("filled") - 1) / (block_documents * _DOCUMENT_BYTES))
    return write_and_reload(
        running_totals.select("node", "component", block.alias("block"))
    )


def _fetch_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fetch and materialize the text of each candidate node so both passes can reuse it."""
    key_cols = [f"first.{name}" for name in documents.DOCUMENT_KEY]
    node_keys = broadcast_if_small(candidates.select("node", *key_cols))
    matched = lookup_join(
        docs.select(*documents.key(), documents.text()),
        node_keys,
        documents.DOCUMENT_KEY,
        "inner",
    )
    return write_and_reload(matched.select("node", "text").distinct())


def _filter_unresolved_buckets(non_hubs: DataFrame) -> DataFrame:
    """Keep the memberships of buckets that span both multiple blocks and multiple components."""
    has_multiple = [F.min(name) != F.max(name) for name in ("block", "component")]
    buckets = (
        non_hubs.groupBy("bucket")
        .agg((has_multiple[0] & has_multiple[1]).alias("open"))
        .filter("open")
    )
    return write_and_reload(
        lookup_join(non_hubs.drop("block"), buckets, ["bucket"], "left_semi")
    )


def _meetings(memberships: DataFrame) -> DataFrame:
    """Return the (``block``, ``other``) block pairs to compare, with their ``shared`` buckets."""
    sole_component = when(F.min("component") == F.max("component"), F.min("component"))
    bucket_blocks = write_and_reload(
        memberships.groupBy("bucket", "block").agg(sole_component.alias("only"))
    )
    block_counts = bucket_blocks.dropna().groupBy("bucket", "only").count()
    largest_components = block_counts.groupBy("bucket").agg(
        F.max(struct("count", "only"))["only"].alias("only")
    )
    # Blocks entirely within a bucket's largest component are already connected to each other.
    remaining_blocks = lookup_join(
        bucket_blocks, largest_components, ["bucket", "only"], "left_anti"
    )
    pairs = lookup_join(
        remaining_blocks,
        bucket_blocks.toDF("bucket", "other", "theirs"),
        ["bucket"],
        "inner",
    )
    unresolved_pairs = pairs.filter(coalesce(col("only") != col("theirs"), lit(True)))
    reversed_pair = struct(col("other").alias("block"), col("block").alias("other"))
    symmetric_pairs = unresolved_pairs.select(
        "bucket", inline(array(struct("block", "other"), reversed_pair))
    )
    return symmetric_pairs.groupBy("block", "other").agg(
        collect_set("bucket").alias("shared")
    )
