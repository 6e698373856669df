"""Validate generated commentary against the market data it describes.

The checks take rows with ``reply_id``, ``watchlist_id``, ``snapshot_date`` and ``commentary``.
Snapshots are filtered to the dates needed to validate those rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    contains,
    date_add,
    endswith,
    explode,
    expm1,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    min_by,
    nullif,
    sqrt,
    struct,
    substring_index,
    unix_micros,
    when,
)

from snapmart.analytics.prices import adjacent_day_value
from snapmart.commentary.claims import extract_claims, strip_linking_words, words
from snapmart.functions.columns import null_safe_isin
from snapmart.functions.dates import DAY, HOUR, day_start, to_micros, with_snapshot_date
from snapmart.functions.numbers import finite_or_null, safe_log
from snapmart.models.star import daily_snapshots, drop_null_coin_ids
from snapmart.operators.joins import lookup_join
from snapmart.reports.requests import get_watchlist_quotes, top_movers
from snapmart.schemas import SNAPSHOT_ORDER
from snapmart.session import materialize_with_metric

# The 24-hour change varies through the day, and the model saw it at some point near the day's end.
# A valid figure may therefore differ from the last snapshot by an absolute tolerance (percentage
# points) plus a relative one. If that snapshot was stale at the end of the day, further drift is
# modeled as a random walk, and figures within the wider tolerance are unverifiable.
DRIFT_ABS_TOLERANCE = 2.0
DRIFT_REL_TOLERANCE = 0.3
FRESHNESS_THRESHOLD = 2 * HOUR

_WATCHLIST_DAY_KEY = ("watchlist_id", "full_date")
_CLAIM_KEY = ("reply_id", "claim_no")


def _prepare_check_inputs(
    df: DataFrame, snapshots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` to parse it once; filter snapshots to its dates and the day before each."""
    materialized, dates = materialize_with_metric(df, collect_set("snapshot_date"))
    date_filter = null_safe_isin(
        "snapshot_date", [*dates, *(day - DAY for day in dates)]
    )
    return (
        materialized.withColumnRenamed("snapshot_date", "full_date"),
        with_snapshot_date(drop_null_coin_ids(snapshots)).filter(date_filter),
    )


def check_top_movers(
    commentary: DataFrame, watchlists: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Check each commentary for the exact names of its watchlist's top gainer and loser that day."""
    answers, snapshots = _prepare_check_inputs(commentary, snapshots)
    gainer, loser = top_movers(
        struct("coin_id", nullif("coin_name", lit("")).alias("name"))
    )
    movers = (
        get_watchlist_quotes(answers, watchlists, daily_snapshots(snapshots))
        .groupBy(*_WATCHLIST_DAY_KEY)
        .agg(gainer.alias("gainer"), loser.alias("loser"))
    )
    return lookup_join(answers, movers, _WATCHLIST_DAY_KEY).select(
        "reply_id",
        col("gainer.coin_id").alias("top_gainer"),
        contains("commentary", "gainer.name").alias("gainer_named"),
        col("loser.coin_id").alias("top_loser"),
        contains("commentary", "loser.name").alias("loser_named"),
    )


def _build_reference_data(snapshots: DataFrame) -> DataFrame:
    """Return the name, symbol, latest change, drift tolerances and change range per coin and day."""
    reported_change = finite_or_null("price_change_24h")
    log_price = safe_log("price_usd")
    # The feed also reports 0 when the change is unknown.
    nonzero_change = nullif(reported_change, lit(0.0))
    daily_stats = snapshots.groupBy(
        "coin_id", col("snapshot_date").alias("full_date")
    ).agg(
        F.max(struct(*SNAPSHOT_ORDER)).alias("last"),
        F.min(nonzero_change).alias("low"),
        F.max(nonzero_change).alias("high"),
    )
    close_to_close_change = 100 * expm1(log_price - adjacent_day_value(log_price, -1))
    change = coalesce(nonzero_change, close_to_close_change, reported_change)
    age_micros = unix_micros(day_start(date_add("full_date", 1))) - unix_micros(
        "fetched_at"
    )
    staleness_factor = greatest(age_micros / to_micros(FRESHNESS_THRESHOLD), lit(1))
    drift_tolerance = DRIFT_ABS_TOLERANCE + DRIFT_REL_TOLERANCE * F.abs("change")
    reference_values = struct(
        "coin_id",
        "change",
        drift_tolerance.alias("drift"),
        (drift_tolerance * sqrt(staleness_factor)).alias("reach"),
        least("low", "change").alias("low"),
        greatest("high", "change").alias("high"),
    )
    return (
        daily_stats.select("*", "last.*")
        .withColumn("change", change)
        .select(
            "coin_id",
            "full_date",
            "coin_name",
            "symbol",
            reference_values.alias("evidence"),
        )
    )


def _resolve_claim_subjects(
    claims: DataFrame, watchlists: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return reference data for the watchlist coin whose name or symbol ends a claim's ``lead_in``.

    Prefer the longest matching label, then the coin whose change is closest to the stated one.
    The join key includes the label's last word to limit the number of candidate pairs.
    """
    labels = (
        get_watchlist_quotes(claims, watchlists, _build_reference_data(snapshots))
        .withColumn("label", explode(array(words("coin_name"), words("symbol"))))
        .withColumn("last_word", substring_index("label", " ", -1))
        .filter(col("label") != "")
    )
    # A label may itself end in a linking word, so try both the original and the stripped lead-in.
    lead_in_variants = explode(
        array_distinct(array("lead_in", strip_linking_words("lead_in")))
    )
    keyed_claims = claims.withColumn("lead_in", lead_in_variants)
    keyed_claims = keyed_claims.withColumn(
        "last_word", substring_index("lead_in", " ", -1)
    )
    abs_error = F.abs(col("stated_change") - col("evidence.change"))
    sort_key = struct(-length("label"), abs_error.isNull(), abs_error, "coin_id")
    return (
        lookup_join(keyed_claims, labels, [*_WATCHLIST_DAY_KEY, "last_word"], "inner")
        .filter(endswith("lead_in", "label"))
        .groupBy(*_CLAIM_KEY)
        .agg(min_by("evidence", sort_key).alias("subject"))
        .select(*_CLAIM_KEY, "subject.*")
    )


def _claim_verdict() -> Column:
    claimed = col("stated_change")
    actual = col("change")
    direction = col("direction")
    rounding = col("rounding")
    low = col("low")
    high = col("high")
    excess_error = F.abs(claimed - actual) - rounding
    within_tolerance = claimed.isNull() | (excess_error <= col("drift"))
    direction_observed = greatest(direction * low, direction * high) > 0
    return (
        when(direction == 0, "wrong_direction")
        .when(direction.isNull() | actual.isNull(), "unverifiable")
        .when(excess_error <= 0, "consistent")
        .when(
            (direction * actual < 0) & direction_observed & within_tolerance,
            "unverifiable",
        )
        .when(direction * actual < 0, "wrong_direction")
        .when(claimed.isNull() & (actual == 0), "unverifiable")
        .when(
            within_tolerance | claimed.between(low - rounding, high + rounding),
            "consistent",
        )
        .when(excess_error <= col("reach"), "unverifiable")
        .otherwise("wrong_figure")
    )


def check_claims(
    commentary: DataFrame, watchlists: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Assign a ``verdict`` to each percentage and each direction-only claim about a watchlist coin.

    Direction is checked first. A claim that contradicts the day's last 24-hour change is
    'wrong_direction' unless rounding explains it, or 'unverifiable' if that direction was also
    observed that day and the figure is within tolerance. A claim with the correct direction is
    'consistent' if its figure is within the drift tolerance or the intraday range, 'unverifiable'
    if a stale snapshot could explain it, and 'wrong_figure' otherwise. A percentage is also
    'unverifiable' if it has no direction, its coin is not on the watchlist, or the coin's change
    is unknown.
    """
    claims, snapshots = _prepare_check_inputs(extract_claims(commentary), snapshots)
    enriched_claims = lookup_join(
        claims, _resolve_claim_subjects(claims, watchlists, snapshots), _CLAIM_KEY
    )
    return enriched_claims.filter(isnotnull("rounding") | isnotnull("coin_id")).select(
        *_CLAIM_KEY,
        "watchlist_id",
        col("full_date").alias("snapshot_date"),
        "coin_id",
        "statement",
        "stated_change",
        col("change").alias("actual_change"),
        (col("drift") + col("rounding")).alias("tolerance"),
        _claim_verdict().alias("verdict"),
    )


def find_unconfirmed_claims(
    commentary: DataFrame, watchlists: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the claims that :func:`check_claims` does not confirm, for manual review."""
    return check_claims(commentary, watchlists, snapshots).filter(
        col("verdict") != "consistent"
    )
