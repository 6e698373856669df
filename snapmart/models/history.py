"""SCD Type 2 histories of each coin's rank and labels (name and symbol)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    trunc,
    when,
)

from snapmart.operators.joins import broadcast_if_small, lookup_join
from snapmart.operators.ordered import with_lag_and_lead
from snapmart.operators.versions import (
    changed_rows,
    current_flag,
    is_version_start,
    previous_value,
    validity_intervals,
)
from snapmart.schemas import LABEL_COLUMNS
from snapmart.session import materialize

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")
HISTORY_COLUMNS = ("coin_id", "market_cap_rank", *VALIDITY_COLUMNS)


def dim_coin_history(fact: DataFrame, null_safe: bool = False) -> DataFrame:
    """Collapse each coin's daily ranks into SCD Type 2 versions, each valid until the next starts.

    Missing days do not close a version, and a coin that stops reporting stays current. By
    default a change to a null rank starts no version, but the day after a null always does:
    ranks 5, null, null, 5 start versions on days 1, 3 and 4. With ``null_safe``, null is
    compared like any other value, which gives days 1, 2 and 4.
    """
    ranks = fact.select("coin_id", "full_date", "market_cap_rank")
    lagged = previous_value(ranks, ["coin_id"], "full_date", "market_cap_rank")
    version_starts = changed_rows(lagged, "market_cap_rank", null_safe=null_safe)
    return validity_intervals(version_starts, ["coin_id"], "full_date").select(
        *HISTORY_COLUMNS
    )


def previous_rank(history: DataFrame) -> DataFrame:
    """Add ``previous_rank``, the rank in the coin's preceding version."""
    version_window = Window.partitionBy("coin_id").orderBy("valid_from")
    return history.withColumn(
        "previous_rank", lag("market_cap_rank").over(version_window)
    )


def build_resumable_history(
    fact: DataFrame, prior_ranks: DataFrame | None = None
) -> DataFrame:
    """Build the default history in its stored form, with the state needed to resume from any day.

    Besides ``previous_rank`` and the month ``closed_in``, each version records ``unranked_on``: any
    null-rank day merged into it, which determines whether the next day starts a new version.
    ``prior_ranks`` comes from :func:`reconstruct_daily_ranks` and covers the days before ``fact``.
    """
    rank = col("market_cap_rank")
    is_start = col("opens")
    daily_ranks = fact.filter(isnotnull("full_date")).select(
        "coin_id", "full_date", rank, lit(None).cast("long").alias("inherited_rank")
    )
    if prior_ranks is not None:
        daily_ranks = daily_ranks.unionByName(prior_ranks)
    lagged = previous_value(daily_ranks, ["coin_id"], "full_date", "market_cap_rank")
    flagged = lagged.withColumn("opens", is_version_start("market_cap_rank"))
    events = flagged.filter(is_start | rank.isNull())
    date_window = Window.partitionBy("coin_id").orderBy("full_date")
    unranked_on = lead(when(~is_start, col("full_date"))).over(date_window)
    version_starts = events.withColumn("unranked_on", unranked_on).filter(is_start)
    return validity_intervals(version_starts, ["coin_id"], "full_date").select(
        *HISTORY_COLUMNS,
        coalesce(lag(rank).over(date_window), "inherited_rank").alias("previous_rank"),
        "unranked_on",
        trunc("valid_to", "month").alias("closed_in"),
    )


def reconstruct_daily_ranks(versions: DataFrame, cutoff_col: str) -> DataFrame:
    """Reconstruct the daily ranks recorded in stored versions, for dates before ``cutoff_col``."""
    start_row = struct(
        col("valid_from").alias("full_date"),
        "market_cap_rank",
        col("previous_rank").alias("inherited_rank"),
    )
    null_rank = lit(None).cast("long")
    unranked_row = struct(
        col("unranked_on").alias("full_date"),
        null_rank.alias("market_cap_rank"),
        null_rank.alias("inherited_rank"),
    )
    daily_ranks = versions.select(
        "coin_id", cutoff_col, inline(array(start_row, unranked_row))
    )
    return daily_ranks.filter(col("full_date") < col(cutoff_col)).drop(cutoff_col)


def diff_history(stored: DataFrame, target: DataFrame) -> DataFrame:
    """Return the versions to insert, update and delete so that ``stored`` matches ``target``."""
    state = struct("market_cap_rank", "valid_to", "is_current")
    combined = stored.select("coin_id", "valid_from", state.alias("old")).unionByName(
        target.select("coin_id", "valid_from", state.alias("new")),
        allowMissingColumns=True,
    )
    paired = combined.groupBy("coin_id", "valid_from").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed = paired.filter(~old.eqNullSafe(new)).withColumn(
        "state", coalesce(new, old)
    )
    return changed.select("*", "state.*").select(
        *HISTORY_COLUMNS, action.alias("merge_action")
    )


def coin_name_history(snapshots: DataFrame) -> DataFrame:
    """Build a timestamp-level history of each coin's name and symbol, ignoring rows missing either.

    Most coins never change their label, so only the snapshots of renamed coins are sorted.
    """
    labelled = snapshots.select("coin_id", *LABEL_COLUMNS, "fetched_at").dropna()
    first_seen = materialize(
        labelled.groupBy("coin_id", *LABEL_COLUMNS).agg(
            F.min("fetched_at").alias("fetched_at")
        )
    )
    renamed_coins = broadcast_if_small(
        first_seen.groupBy("coin_id").count().filter("count > 1")
    )
    candidates = lookup_join(
        labelled, renamed_coins, ["coin_id"], "left_semi"
    ).unionByName(first_seen)
    deduplicated = candidates.groupBy(
        col("fetched_at").alias("valid_from"), "coin_id"
    ).agg(F.max(struct(*LABEL_COLUMNS)).alias("label"))
    lagged = with_lag_and_lead(
        deduplicated, ["coin_id"], ["valid_from"], "label", before="previous"
    )
    version_starts = changed_rows(lagged, "label").select(
        "coin_id", "label.*", "valid_from"
    )
    versions = with_lag_and_lead(
        version_starts, ["coin_id"], ["valid_from"], "valid_from", after="valid_to"
    )
    return versions.withColumn("is_current", current_flag("valid_to"))
