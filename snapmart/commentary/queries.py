"""Commentary jobs that run on a folder of input tables, using the offline model by default."""

from pyspark.sql import DataFrame, SparkSession

from snapmart.commentary import checks, prompts, publishing, replies, writing
from snapmart.models.history import dim_coin_history
from snapmart.models.star import dim_coin_latest, fct_prices
from snapmart.models.summary import daily_summary
from snapmart.plans.queries import build_refreshed_warehouse
from snapmart.plans.refresh import read_summary
from snapmart.reports.days import at_grain, snapshot_on
from snapmart.session import materialize
from snapmart.sources.chat import ChatModel, OfflineChatModel
from snapmart.sources.inputs import read_input, read_snapshots
from snapmart.sources.warehouse import Warehouse

OFFLINE_MODEL = OfflineChatModel()


def commentary_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt for each day's top 100 coins without calling a chat model."""
    return prompts.build_commentary_prompts(at_grain(read_snapshots(spark, data_dir)))


def rank_move_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest day's rank change prompt without writing tables or calling a chat model."""
    snapshots = read_snapshots(spark, data_dir)
    price_facts = materialize(fct_prices(snapshots))
    summary = daily_summary(
        price_facts, dim_coin_latest(snapshots), dim_coin_history(price_facts)
    )
    return prompts.build_rank_move_prompts(summary)


def generate_commentary(
    spark: SparkSession, data_dir: str, model: ChatModel | None = OFFLINE_MODEL
) -> DataFrame:
    """Preview each day's commentary without writing it to the commentary table."""
    answers = writing.generate_commentary(
        materialize(commentary_prompts(spark, data_dir)), model
    )
    return answers.select("snapshot_date", "model", "commentary", "cut_short", "error")


def daily_commentary(
    spark: SparkSession, data_dir: str, model: ChatModel | None = OFFLINE_MODEL
) -> DataFrame:
    """Generate and store commentary on each day's top 100 coins."""
    snapshots = at_grain(read_snapshots(spark, data_dir))
    return writing.write_daily_commentary(Warehouse.scratch(spark), snapshots, model)


def rank_move_commentary(
    spark: SparkSession, data_dir: str, model: ChatModel | None = OFFLINE_MODEL
) -> DataFrame:
    """Generate and store commentary on the rank changes in the summary view."""
    warehouse = build_refreshed_warehouse(spark, data_dir)
    return writing.write_rank_move_commentary(warehouse, read_summary(warehouse), model)


def watchlist_commentary(
    spark: SparkSession, data_dir: str, model: ChatModel | None = OFFLINE_MODEL
) -> DataFrame:
    """Generate and store commentary on each watchlist for the latest day."""
    # These prompts need no rank history, so the latest day's snapshots can replace the summary.
    latest_snapshots = snapshot_on(read_snapshots(spark, data_dir))
    watchlists = read_input(spark, data_dir, "watchlists")
    warehouse = Warehouse.scratch(spark)
    return writing.write_watchlist_commentary(
        warehouse, latest_snapshots, watchlists, model
    ).drop("model")


def commentary_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each recorded reply's first answer to a new commentary table, and read it back."""
    warehouse = Warehouse.scratch(spark)
    replies.append_replies(warehouse, read_input(spark, data_dir, "model_replies"))
    return replies.read_stored_replies(warehouse)


def commentary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily token usage and usable answer counts for the recorded chat model calls."""
    return replies.aggregate_model_usage(read_input(spark, data_dir, "model_replies"))


def _read_check_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    answers = replies.extract_first_answers(
        read_input(spark, data_dir, "model_replies")
    )
    return [
        answers,
        read_input(spark, data_dir, "watchlists"),
        read_snapshots(spark, data_dir),
    ]


def commentary_mover_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each recorded commentary names its watchlist's top gainer and top loser."""
    return checks.check_top_movers(*_read_check_inputs(spark, data_dir))


def commentary_fact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims in recorded commentary that the day's data contradicts or cannot confirm."""
    return checks.find_unconfirmed_claims(*_read_check_inputs(spark, data_dir))


def commentary_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and validate recorded answers, and publish the latest valid one per watchlist and day."""
    warehouse = Warehouse.scratch(spark)
    watchlists = read_input(spark, data_dir, "watchlists")
    model_replies = read_input(spark, data_dir, "model_replies")
    publishing.publish_commentary(
        warehouse, model_replies, watchlists, read_snapshots(spark, data_dir)
    )
    return publishing.read_published(warehouse)
