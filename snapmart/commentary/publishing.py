"""Validate recorded replies and publish one commentary per watchlist and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    struct,
    when,
)

from snapmart.commentary.checks import check_claims, check_top_movers
from snapmart.commentary.replies import append_replies, read_stored_replies
from snapmart.functions.columns import null_safe_isin
from snapmart.session import materialize, materialize_with_metric, run_concurrently
from snapmart.sources.warehouse import Warehouse
from snapmart.tables import HELD_COMMENTARY, PUBLISHED_COMMENTARY

WATCHLIST_DAY_KEY = ("watchlist_id", "snapshot_date")
_OUTCOME_COLUMNS = (
    "status",
    "answer_count",
    "held_count",
    "reply_id",
    "model",
    "commentary",
)
_FALSE_CLAIM_VERDICTS = ("wrong_direction", "wrong_figure")


def with_hold_reasons(
    answers: DataFrame, watchlists: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Add a ``reasons`` array of failed checks that block publication; empty for valid answers.

    Possible values are 'cut_short', 'empty', 'wrong_direction', 'wrong_figure', 'gainer_not_named'
    and 'loser_not_named'. Unverifiable claims do not block publication.
    """
    claim_checks, mover_checks = run_concurrently(
        answers.sparkSession,
        lambda: check_claims(answers, watchlists, snapshots),
        lambda: check_top_movers(answers, watchlists, snapshots),
    )
    false_claims = claim_checks.filter(col("verdict").isin(*_FALSE_CLAIM_VERDICTS))
    verdicts = false_claims.groupBy("reply_id").agg(
        collect_set("verdict").alias("verdicts")
    )
    hold_conditions = {
        "cut_short": col("cut_short"),
        "empty": col("commentary") == "",
        **{
            verdict: array_contains("verdicts", verdict)
            for verdict in _FALSE_CLAIM_VERDICTS
        },
        "gainer_not_named": ~col("gainer_named"),
        "loser_not_named": ~col("loser_named"),
    }
    reasons = array_compact(
        array(
            *(when(condition, reason) for reason, condition in hold_conditions.items())
        )
    )
    checked_answers = answers.join(verdicts, "reply_id", "left").join(
        mover_checks, "reply_id", "left"
    )
    return checked_answers.select(*answers.columns, reasons.alias("reasons"))


def select_latest_valid_commentary(
    requested_keys: DataFrame, checked_answers: DataFrame
) -> DataFrame:
    """Select the latest valid answer for each watchlist and day present in either input.

    Ties are broken by the highest ``reply_id``. If there is no valid answer, ``status`` is 'held'
    or 'unanswered' instead of 'published'.
    """
    is_held = array_size("reasons") > 0
    answer = struct("generated_at", "reply_id", "model", "commentary")
    aggregated = (
        checked_answers.unionByName(requested_keys, allowMissingColumns=True)
        .groupBy(*WATCHLIST_DAY_KEY)
        .agg(
            count("reply_id").alias("answer_count"),
            count_if(is_held).alias("held_count"),
            F.max(when(~is_held, answer)).alias("chosen"),
        )
    )
    status = (
        when(isnotnull("chosen"), "published")
        .when(col("answer_count") > 0, "held")
        .otherwise("unanswered")
    )
    return aggregated.select("*", "chosen.*", status.alias("status")).select(
        *WATCHLIST_DAY_KEY, *_OUTCOME_COLUMNS
    )


def publish_commentary(
    warehouse: Warehouse,
    replies: DataFrame,
    watchlists: DataFrame,
    snapshots: DataFrame,
) -> None:
    """Store and validate answers, quarantine invalid ones and publish the latest valid ones.

    All stored answers for the dates in ``replies`` are revalidated, so earlier answers remain
    candidates and leave quarantine if later snapshots support them. Other dates are unchanged.
    The call is idempotent: rerunning it completes an interrupted run without creating duplicates.
    """
    append_replies(warehouse, replies)
    requested_keys, dates = materialize_with_metric(
        replies.select(*WATCHLIST_DAY_KEY).distinct(), collect_set("snapshot_date")
    )
    answers = read_stored_replies(warehouse).filter(
        null_safe_isin("snapshot_date", dates)
    )
    checked_answers = materialize(with_hold_reasons(answers, watchlists, snapshots))
    held_answers = checked_answers.filter(array_size("reasons") > 0)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_days(HELD_COMMENTARY, held_answers, dates),
        lambda: warehouse.upsert(
            PUBLISHED_COMMENTARY,
            select_latest_valid_commentary(requested_keys, checked_answers),
            WATCHLIST_DAY_KEY,
        ),
    )


def read_published(warehouse: Warehouse) -> DataFrame:
    """Read the published commentary table, which has one row per watchlist and day."""
    return warehouse.read(PUBLISHED_COMMENTARY).select(
        *WATCHLIST_DAY_KEY, *_OUTCOME_COLUMNS
    )
