"""Joins that stay balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from snapmart.session import materialize, materialize_with_metric

BROADCAST_BYTES = 16 * 1024 * 1024
# Fraction of rows sampled to detect hot keys, and the sample count that a hot key must exceed.
HOT_KEY_SAMPLE_FRACTION = 0.01
HOT_KEY_COUNT_THRESHOLD = 100
# Number of indexed 64-bit words in a Bloom filter, sized to fit within BROADCAST_BYTES.
FILTER_WORDS = 2**20
# At this many keys the false positive rate is about 50%, and the filter is no longer worth its scan.
FILTER_KEYS = 32 * FILTER_WORDS


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys`` using null-safe equality.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from a
    shuffle, which a table just aggregated on the same keys does not. The null-safe condition
    gives each side its own shuffle, so the split is always possible. If null keys must not
    match, filter them out of ``table``.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left :func:`lookup_join`, salting the hot keys of ``rows`` to spread them across tasks.

    AQE measures skew in compressed bytes, so it can miss millions of narrow, similar rows.
    This function samples ``rows`` to find keys that exceed one task's share, salts those keys,
    and replicates only their rows of ``table`` for each salt value. Sampling affects the balance,
    never the result. ``rows`` is read twice, so it should be materialized.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = rows.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    key_count = col("_seen")
    counts, (sample_size, max_count) = materialize_with_metric(
        sample.groupBy(*keys).agg(count("*").alias("_seen")),
        array(F.sum(key_count), F.max(key_count)),
    )
    skew_threshold = max((sample_size or 0) / num_partitions, HOT_KEY_COUNT_THRESHOLD)
    if (max_count or 0) <= skew_threshold:
        return lookup_join(rows, table, keys)
    # Safe to broadcast: there are always fewer hot keys than shuffle partitions.
    num_salts = ceil(4 * key_count / skew_threshold).alias("_lanes")
    hot_keys = broadcast(
        counts.filter(key_count > skew_threshold).select(*keys, num_salts)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(df, hot_keys, keys)
            .fillna({"_lanes": 1})
            .withColumn("_lane", salt)
            .drop("_lanes")
        )

    salted_rows = add_salt(rows, pmod(xxhash64(*rows.columns), "_lanes") + 1)
    replicated_table = add_salt(table, explode(sequence(lit(1), "_lanes")))
    return lookup_join(salted_rows, replicated_table, [*keys, "_lane"]).drop("_lane")


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the broadcast size of ``columns`` for one row, in bytes."""
    return octet_length(to_json(struct(*columns), {"ignoreNullFields": "false"}))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is at most ``max_bytes``."""
    materialized, size_bytes = materialize_with_metric(
        df, F.sum(estimate_row_bytes(df.columns))
    )
    return broadcast(materialized) if (size_bytes or 0) <= max_bytes else materialized


def sift(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``table`` and non-matches.

    Uses a Bloom filter in which each key sets three bits of one word, so building it takes one
    aggregation and probing it takes one broadcast join. Key types must match on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(FILTER_WORDS))

    def get_bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    mask = get_bit_mask(40).bitwiseOR(get_bit_mask(46)).bitwiseOR(get_bit_mask(52))
    bloom_filter = materialize(
        table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop(*bloom_filter.columns), probed.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def _prepare_lookup_table(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return the materialized ``table``, with a broadcast hint if small, and whether to use :func:`sift`."""
    metrics = array(F.sum(estimate_row_bytes(table.columns)), count("*"))
    lookup_table, (size_bytes, row_count) = materialize_with_metric(table, metrics)
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return broadcast(lookup_table), False
    return (
        lookup_table,
        row_count <= FILTER_KEYS
        and rows.select(*keys).dtypes == lookup_table.select(*keys).dtypes,
    )


def sparse_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a 'left' or 'left_anti' :func:`lookup_join` optimized for wide rows with a low match rate.

    A small ``table`` is broadcast. With a larger one, only the rows that pass :func:`sift` are
    shuffled; if it has too many keys for the Bloom filter, all rows are. The strategy affects the
    cost, never the result. ``rows`` may be read twice, so it should be materialized.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"Not a join that keeps the rows without a partner: {how!r}")
    lookup_table, use_bloom_filter = _prepare_lookup_table(rows, table, keys)
    if not use_bloom_filter:
        return lookup_join(rows, lookup_table, keys, how)
    candidates, unmatched = sift(rows, lookup_table, keys)
    return lookup_join(candidates, lookup_table, keys, how).unionByName(
        unmatched, allowMissingColumns=True
    )


def without(rows: DataFrame, unwanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` against ``unwanted`` on ``keys``, using :func:`sparse_lookup_join`."""
    return sparse_lookup_join(rows, unwanted.select(*keys), keys, "left_anti")


def having(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to ``wanted`` on ``keys``, keeping the rows that :func:`without` drops.

    Most unmatched rows are never shuffled.
    """
    lookup_table, use_bloom_filter = _prepare_lookup_table(
        rows, wanted.select(*keys), keys
    )
    candidates = sift(rows, lookup_table, keys)[0] if use_bloom_filter else rows
    return lookup_join(candidates, lookup_table, keys, "left_semi")


def attach_attributes(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner-join a dimension. Null keys are dropped, and duplicate dimension keys fan out fact rows."""
    return lookup_join(fact, dim.filter(col(key).isNotNull()), [key], "inner")


def attach_current_version(fact: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Left-join each key's current version. Unmatched fact rows are kept, with nulls."""
    current = history.filter(col("is_current") & col(key).isNotNull())
    return lookup_join(fact, current.drop("valid_to", "is_current"), [key])
