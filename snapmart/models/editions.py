"""Point-in-time summaries (editions), each based on the data loaded by the end of a past day.

All editions come from one aggregation of the snapshots instead of one rebuild each. While a coin's
days arrive in order, its history is append-only, so one pass over the days serves all editions.
Only a load that updates or precedes an already loaded day starts a new load interval (``era_from``
to ``era_to``), for which the pass is repeated. After the aggregation, the number of dates bounds
the row count, even for a hot key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from snapmart.functions.dates import utc_day
from snapmart.models.star import drop_null_coin_ids
from snapmart.models.summary import SUMMARY_COLUMNS
from snapmart.operators.ranking import latest_per_key
from snapmart.operators.versions import is_version_start
from snapmart.schemas import RAW_COLUMNS, SNAPSHOT_ORDER

EDITION_COLUMNS = ("as_of_date", *SUMMARY_COLUMNS)


def build_summary_editions(snapshots: DataFrame) -> DataFrame:
    """For each UTC date of ``loaded_at`` (``as_of_date``), summarize the rows loaded by then.

    Late-arriving rows never change earlier editions, and replayed rows count from their first load.
    The last edition equals the daily summary.
    """
    dated = snapshots.select(
        *RAW_COLUMNS,
        utc_day("fetched_at").alias("full_date"),
        utc_day("loaded_at").alias("known_from"),
    )
    daily_rows = _with_rank_changes(_explode_by_interval(_build_revisions(dated)))
    as_of = col("as_of_date")
    is_effective = (as_of >= greatest("known_from", "era_from")) & (
        isnull("era_to") | (as_of < col("era_to"))
    )
    # Safe to broadcast: there is only one row per day.
    joined = daily_rows.join(broadcast(_latest_date_per_edition(dated)), "full_date")
    return joined.filter(is_effective).select(*EDITION_COLUMNS)


def _latest_date_per_edition(dated: DataFrame) -> DataFrame:
    """Return each edition's ``as_of_date`` and the latest ``full_date`` loaded by then."""
    loads = dated.groupBy(col("known_from").alias("as_of_date")).agg(
        F.max("full_date").alias("full_date")
    )
    return loads.withColumn(
        "full_date", F.max("full_date").over(Window.orderBy("as_of_date"))
    )


def _build_revisions(dated: DataFrame) -> DataFrame:
    """Return each snapshot that was latest for its coin and day from ``known_from`` until ``known_to``."""
    day_keys = ["coin_id", "full_date"]
    valid_rows = drop_null_coin_ids(dated).filter(isnotnull("full_date"))
    # Repartition by coin once so that all subsequent windows reuse the same shuffle.
    latest_per_load = latest_per_key(
        valid_rows, [*day_keys, "known_from"], SNAPSHOT_ORDER
    ).repartition("coin_id")
    load_window = Window.partitionBy(*day_keys).orderBy("known_from")
    sort_key = struct(*SNAPSHOT_ORDER)
    previous_max = F.max(sort_key).over(
        load_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    revisions = latest_per_load.withColumn(
        "wins", coalesce(sort_key > previous_max, lit(True))
    ).filter("wins")
    return revisions.drop("wins").withColumn(
        "known_to", lead("known_from").over(load_window)
    )


def _explode_by_interval(revisions: DataFrame) -> DataFrame:
    """Emit each revision once per load interval (``era_from`` until ``era_to``) in which it is valid."""
    coin_window = Window.partitionBy("coin_id").orderBy("load_day")
    preceding_window = coin_window.rangeBetween(Window.unboundedPreceding, -1)
    full_window = coin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_in_order = col("full_date") > F.max("full_date").over(preceding_window)
    interval_start = when(~coalesce(is_in_order, lit(False)), col("known_from"))
    with_starts = (
        revisions.withColumn("load_day", unix_date("known_from"))
        .withColumn("start", interval_start)
        .withColumn("first_era", F.max("start").over(coin_window))
        .withColumn("starts", sort_array(collect_set("start").over(full_window)))
    )
    interval_ends = F.slice("starts", 2, size("starts"))
    intervals = arrays_zip(
        col("starts").alias("era_from"), interval_ends.alias("era_to")
    )
    valid_intervals = F.filter(
        intervals,
        lambda interval: (interval["era_from"] >= col("first_era"))
        & (isnull("known_to") | (interval["era_from"] < col("known_to"))),
    )
    return with_starts.select(*revisions.columns, inline(valid_intervals))


def _with_rank_changes(daily_rows: DataFrame) -> DataFrame:
    """Add ``rank_changed_on`` and ``previous_rank`` as of each row's ``full_date``."""
    date_window = Window.partitionBy("coin_id", "era_from").orderBy("full_date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_start = is_version_start("market_cap_rank")
    # Wrap the rank in a struct so that null ranks are forward-filled too.
    version = last(when(is_start, struct("market_cap_rank")), ignorenulls=True).over(
        running_window
    )
    rank_change = struct(col("full_date").alias("rank_changed_on"), "previous_rank")
    return (
        daily_rows.withColumn("previous", lag("market_cap_rank").over(date_window))
        .withColumn("version", version)
        .withColumn("previous_rank", lag("version.market_cap_rank").over(date_window))
        .withColumn(
            "move",
            last(when(is_start, rank_change), ignorenulls=True).over(running_window),
        )
        .select(*daily_rows.columns, "move.*")
    )
