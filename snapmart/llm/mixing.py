"""Mix sources to target weights using systematic sampling.

Each source is allocated a share of a word budget, which determines the expected number of copies
of its documents. A running sum of these expectations is computed per source and shifted by one
random offset. A document is sampled once for each integer in its interval of the sum, so its copy
count is its expected count rounded down or up.

The running sum is ordered by document size. This spreads the sample evenly across short and long
documents, and each source deviates from its target by less than its longest document. The sums use
exact decimals over range partitions, so large sources are split across tasks and reruns are
deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from snapmart.llm import documents
from snapmart.llm.storage import write_and_reload
from snapmart.operators.joins import broadcast_if_small, lookup_join
from snapmart.operators.ordered import (
    COPY_NUMBER_COLUMN,
    with_copy_number,
    with_row_number,
    with_running_aggregates,
)

_MIX_KEY = (*documents.DOCUMENT_KEY, "source")
_COPIES_TYPE = "decimal(20, 12)"
_OFFSET_STEPS = 10**9


def _source() -> Column:
    return col("source").cast("string").alias("source")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sorted sources, with null last."""
    sources = write_and_reload(docs.select(_source()).distinct())
    numbered = with_row_number(sources, [], [asc_nulls_last("source")])
    weights = array(*(lit(float(weight)) for weight in pattern))
    weight_index = ((col("position") - 1) % len(pattern)).cast("int")
    return numbered.select("source", weights[weight_index].alias("weight"))


def with_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to a DataFrame of ``source``, ``source_size`` and ``weight``.

    Allocates ``budget`` times the total size in proportion to weight. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed to the other sources.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    # Water-filling: sources saturate in order of cap / weight. Assuming all earlier sources are
    # saturated gives a candidate level (words per unit weight). The true level is the maximum.
    running_totals = with_running_aggregates(
        sources.filter(weight > 0),
        [],
        [cap / weight, "source"],
        inclusive=False,
        full_size=("sum", "source_size"),
        full_weight=("sum", weight),
    )
    remaining_budget = budget * (total_size or 0) - coalesce(
        "full_size", lit(0)
    ) * float(max_epochs)
    remaining_weight = greatest(
        (total_weight or 0) - coalesce("full_weight", lit(0.0)), weight
    )
    words_per_weight = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn("target", least(cap, weight * words_per_weight))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of ``docs``, which must have a ``source`` column.

    ``weights`` has ``source`` and ``weight`` columns; see :func:`with_source_targets`. Null is a
    valid source. Sources without a positive weight and texts without words are never sampled.
    Duplicate rows are counted and sampled individually, and a seeded hash breaks ties on size.
    See :mod:`snapmart.llm.documents` for the handling of null ids, extra columns and empty input.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, ``target``, ``taken`` (words sampled
    across all copies), ``copies``, ``source`` and ``text_hash``.
    """
    word_count = size(documents.words(documents.text())).cast("long")
    doc_sizes = write_and_reload(
        docs.select(*documents.key(), _source(), word_count.alias("size"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    sources = write_and_reload(
        lookup_join(source_sizes, source_weights, ["source"]).withColumn(
            "weight", weight
        )
    )
    targets = broadcast_if_small(
        with_source_targets(sources, budget, max_epochs).drop("weight")
    )

    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0
    )
    docs_with_targets = lookup_join(with_copy_number(doc_sizes), targets, ["source"])
    running_totals = with_running_aggregates(
        docs_with_targets.withColumn("expected", sampling_rate.cast(_COPIES_TYPE)),
        ["source"],
        ["size", xxhash64(lit(seed), *documents.DOCUMENT_KEY), COPY_NUMBER_COLUMN],
        reached=("sum", "expected"),
    )
    offset = pmod(xxhash64(lit(seed), "source"), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    interval_end = col("reached") + offset.cast(_COPIES_TYPE)
    copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast("long")
    return running_totals.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "text_hash",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to its copy count from :func:`plan_mix`.

    Rows with the same id, text and source are all emitted as copies of one representative row.
    """
    copy_counts = write_and_reload(plan.select(*_MIX_KEY, "copies"))
    rows = documents.deduplicate_by_key(
        documents.pack_rows(docs, _source()), copy_counts, _MIX_KEY
    )
    sampled = lookup_join(
        rows,
        broadcast_if_small(copy_counts.filter(col("copies") > 0)),
        _MIX_KEY,
        "inner",
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
