"""Load, model and report on periodic market snapshots."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from snapmart.catalogue import discover_queries
from snapmart.commentary import publishing, writing
from snapmart.ingest.feed import ingest_responses
from snapmart.ingest.files import bad_lines, ndjson_load
from snapmart.ingest.raw import LoadReport, compact_snapshots, get_active_snapshots
from snapmart.ingest.watchlists import build_page_requests
from snapmart.plans.archive import backfill_summaries, read_editions
from snapmart.plans.end_to_end import feed_to_summary
from snapmart.plans.reconcile import stale_models
from snapmart.plans.refresh import describe_models, read_summary, refresh_all
from snapmart.plans.repair import find_bad_quotes, withdraw_quotes
from snapmart.plans.upkeep import load_and_compact
from snapmart.reports.dashboard import Dashboard
from snapmart.reports.days import snapshot_on
from snapmart.session import build_session, materialize
from snapmart.sources.chat import ChatModel, HttpChatModel, OfflineChatModel
from snapmart.sources.feed import HttpTransport, market_feed_scan
from snapmart.sources.inputs import INPUT_SCHEMAS
from snapmart.sources.landing import read_files, read_lines
from snapmart.sources.replay import stream_snapshots
from snapmart.sources.warehouse import DEFAULT_SHARDS, Warehouse
from snapmart.streaming import alerts, live, loading
from snapmart.streaming.batches import Sink
from snapmart.tables import APPENDED, RAW

CHAT_KEY_ENV_VAR = "SNAPMART_CHAT_KEY"
SNAPSHOT_STREAMS = {
    "refresh": loading.incremental_refresh,
    "latest-quotes": live.stream_latest_quotes,
    "market-totals": live.stream_market_totals,
    "hourly-candles": live.stream_hourly_candles,
    "rank-changes": alerts.stream_rank_changes,
}

log = logging.getLogger(__name__)


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.namespace, args.warehouse, args.shards)


def _read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)


def _load_watchlists(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.watchlists:
        return _read_table(spark, "watchlists", args.watchlists)
    if args.coins:
        return spark.createDataFrame([(0, args.coins)], INPUT_SCHEMAS["watchlists"])
    raise SystemExit("Name the coins with --coins or --watchlists.")


def _load_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.responses:
        return _read_table(spark, "feed_responses", args.responses)
    run_key = args.run_key or datetime.now(timezone.utc).isoformat()
    requests = build_page_requests(_load_watchlists(spark, args), run_key)
    return market_feed_scan(requests, HttpTransport(args.feed_url), args.parallel_calls)


def _build_chat_model(args: argparse.Namespace) -> ChatModel | None:
    key = os.environ.get(CHAT_KEY_ENV_VAR)
    if args.offline:
        return OfflineChatModel()
    if args.model_url and args.model and key:
        return HttpChatModel(args.model_url, args.model, key)
    log.warning(
        "No commentary: it needs --model-url, --model and %s.", CHAT_KEY_ENV_VAR
    )
    return None


def _write_or_show(rows: DataFrame, name: str, args: argparse.Namespace) -> None:
    if args.out:
        rows.write.parquet(f"{args.out}/{name}")
    else:
        print(name)
        rows.show(args.rows, truncate=args.width)


def _report_load_result(report: LoadReport) -> None:
    """Print a load's outcome, and fail if it refused all there was, so that a scheduler notices."""
    print(report)
    if report.refused_all:
        raise SystemExit("Nothing could be loaded. The rejected_* tables say why.")


def ingest_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the feed's good runs to the raw table."""
    _report_load_result(
        ingest_responses(_build_warehouse(spark, args), _load_responses(spark, args))
    )


def load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a folder's valid JSON files to the raw table."""
    _report_load_result(
        ndjson_load(_build_warehouse(spark, args), args.folder, args.load_id)
    )


def check_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the lines that would keep a folder's files from loading."""
    _write_or_show(bad_lines(read_files(spark, args.folder)), "bad_lines", args)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the loads of the raw table and the other logs into one partition a day."""
    warehouse = _build_warehouse(spark, args)
    recent = col("snapshot_date") >= args.since if args.since else lit(True)
    for table in APPENDED:
        by_day = "snapshot_date" in table.partition_by
        if folded := warehouse.settle(table, where=recent if by_day else None):
            print(f"{table.name}: folded {folded} partitions")
    if args.copy:
        distinct = compact_snapshots(warehouse, warehouse.read(RAW).filter(recent))
        print(f"{distinct} distinct snapshots")


def upkeep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the runs and files that are new, and compact the days that they add to."""
    warehouse = _build_warehouse(spark, args)
    responses = (
        _load_responses(spark, args) if args.responses or args.feed_url else None
    )
    lines = read_lines(spark, args.folder) if args.folder else None
    report = load_and_compact(warehouse, responses, lines, args.folder)
    print(report)
    if args.refresh:
        refresh_all(warehouse)
    if report.feed and report.feed.refused_all:
        raise SystemExit(
            "Every feed run was bad. The rejected_responses table says why."
        )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all models from the raw table."""
    warehouse = _build_warehouse(spark, args)
    refresh_all(warehouse)
    _write_or_show(describe_models(warehouse), "models", args)


def verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the stored models with the raw table, and fail if they differ from a rebuild."""
    warehouse = _build_warehouse(spark, args)
    differences = materialize(stale_models(warehouse, get_active_snapshots(warehouse)))
    if not differences.isEmpty():
        _write_or_show(
            differences.orderBy("relation_name", "full_date"), "stale_models", args
        )
        raise SystemExit("The models differ from the raw table. Run 'refresh'.")
    print("The models are current.")


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Withdraw unusable prices and spikes from the models, and list the facts that changed."""
    warehouse = _build_warehouse(spark, args)
    snapshots = warehouse.read(RAW)
    _write_or_show(
        withdraw_quotes(warehouse, snapshots, find_bad_quotes(snapshots)),
        "repaired_facts",
        args,
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the summary as it stood at the end of every day of loading."""
    warehouse = _build_warehouse(spark, args)
    print(f"{backfill_summaries(warehouse, warehouse.read(RAW))} rows archived")


def summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the newest day's prices and rank changes."""
    warehouse = _build_warehouse(spark, args)
    rows = (
        read_editions(warehouse, args.as_of) if args.as_of else read_summary(warehouse)
    )
    _write_or_show(
        rows.orderBy(rows.market_cap_rank.asc_nulls_last(), "coin_id"), "summary", args
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the dashboard's panels for one day."""
    page = Dashboard(
        get_active_snapshots(_build_warehouse(spark, args)), args.day, args.grain
    )
    for panel in args.panel or Dashboard.PANELS:
        _write_or_show(
            getattr(page, panel).orderBy(*Dashboard.PANELS[panel]), panel, args
        )


def commentary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Have a chat model write commentary, and store it."""
    warehouse = _build_warehouse(spark, args)
    model = _build_chat_model(args)
    if args.topic == "rank-moves":
        texts = writing.write_rank_move_commentary(
            warehouse, read_summary(warehouse), model
        )
    elif args.topic == "watchlists":
        lists = _load_watchlists(spark, args)
        newest = read_summary(warehouse)
        texts = writing.write_watchlist_commentary(warehouse, newest, lists, model)
    else:
        day = snapshot_on(get_active_snapshots(warehouse), args.day)
        texts = writing.write_daily_commentary(warehouse, day, model)
    _write_or_show(texts.drop("prompt"), "commentary", args)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check recorded answers against the raw table, and publish one for each list and day."""
    warehouse = _build_warehouse(spark, args)
    replies = _read_table(spark, "model_replies", args.replies)
    lists = _load_watchlists(spark, args)
    snapshots = get_active_snapshots(warehouse)
    publishing.publish_commentary(warehouse, replies, lists, snapshots)
    _write_or_show(publishing.read_published(warehouse), "published_commentary", args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the feed, rebuild the models, store a commentary and show the summary."""
    backfill = (
        _read_table(spark, "coin_snapshots", args.backfill) if args.backfill else None
    )
    warehouse = _build_warehouse(spark, args)
    responses = _load_responses(spark, args)
    _report_load_result(
        feed_to_summary(warehouse, responses, _build_chat_model(args), backfill)
    )
    summary(spark, args)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from a folder: of JSON files for 'ingest', else of Parquet snapshots."""
    sink = Sink(_build_warehouse(spark, args), args.checkpoint, args.interval)
    if args.job == "ingest":
        running = loading.stream_ingest(args.folder, sink)
    elif args.job == "watchlist-alerts":
        snapshots = stream_snapshots(spark, args.folder)
        running = alerts.stream_watchlist_alerts(
            snapshots, sink, _load_watchlists(spark, args)
        )
    else:
        running = SNAPSHOT_STREAMS[args.job](stream_snapshots(spark, args.folder), sink)
    running.awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args.name, args)


def _storage_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--namespace", default="market", help="catalog namespace of the tables"
    )
    parser.add_argument(
        "--warehouse", help="folder of the namespace, if the catalog lacks it"
    )
    parser.add_argument(
        "--shards",
        type=int,
        default=DEFAULT_SHARDS,
        help="parts of each day of a new keyed table",
    )


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--out", help="write Parquet into this folder instead of printing"
    )
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument(
        "--width", type=int, default=200, help="characters to print per value"
    )


def _coin_options(parser: argparse.ArgumentParser) -> None:
    coins = parser.add_mutually_exclusive_group()
    coins.add_argument("--coins", help="coin ids, separated by commas")
    coins.add_argument("--watchlists", help="Parquet table of coin lists")


def _feed_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    source = parser.add_mutually_exclusive_group(required=required)
    source.add_argument("--feed-url", help="address of the feed's markets endpoint")
    source.add_argument("--responses", help="Parquet table of recorded feed responses")
    parser.add_argument(
        "--run-key", help="name of this fetch; repeat it to retry failed runs"
    )
    parser.add_argument("--parallel-calls", type=int, help="most feed calls at a time")
    _coin_options(parser)


def _model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model-url", help=f"chat endpoint, with its key in {CHAT_KEY_ENV_VAR}"
    )
    parser.add_argument("--model", help="name of the chat model")
    parser.add_argument(
        "--offline", action="store_true", help="use the built-in stand-in writer"
    )


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job."""
    parser = argparse.ArgumentParser(prog="snapmart", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler, *option_sets) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        purpose = handler.__doc__
        added = commands.add_parser(name, help=purpose, description=purpose)
        added.set_defaults(handler=handler)
        for add_options in option_sets:
            add_options(added)
        return added

    day = {"type": date.fromisoformat, "help": "YYYY-MM-DD; by default the newest day"}
    command(ingest_feed, _storage_options, _feed_options)

    options = command(load_files, _storage_options)
    options.add_argument("folder")
    options.add_argument(
        "--load-id", help="name of this load; repeating it doubles nothing"
    )

    command(check_files, _output_options).add_argument("folder")

    options = command(compact, _storage_options)
    options.add_argument(
        "--since", type=date.fromisoformat, help="first day; by default all days"
    )
    options.add_argument(
        "--copy", action="store_true", help="also write raw without its replays"
    )

    options = command(upkeep, _storage_options)
    _feed_options(options, required=False)
    options.add_argument(
        "--folder", help="landing folder; files that were loaded may stay in it"
    )
    options.add_argument(
        "--refresh", action="store_true", help="then rebuild the models"
    )

    command(refresh, _storage_options, _output_options)
    command(verify, _storage_options, _output_options)
    command(repair, _storage_options, _output_options)
    command(archive, _storage_options)

    options = command(summary, _storage_options, _output_options)
    options.add_argument(
        "--as-of", type=date.fromisoformat, help="show a day's archived edition"
    )

    options = command(dashboard, _storage_options, _output_options)
    options.add_argument("--day", **day)
    options.add_argument("--grain", choices=("daily", "raw"), default="daily")
    options.add_argument("--panel", action="append", choices=Dashboard.PANELS)

    options = command(
        commentary, _storage_options, _model_options, _coin_options, _output_options
    )
    options.add_argument("topic", choices=("daily", "rank-moves", "watchlists"))
    options.add_argument("--day", **day)

    options = command(publish, _storage_options, _coin_options, _output_options)
    options.add_argument("replies", help="Parquet table of recorded chat model replies")

    options = command(
        run, _storage_options, _feed_options, _model_options, _output_options
    )
    options.add_argument(
        "--backfill", help="Parquet table of earlier snapshots to start from"
    )
    options.set_defaults(as_of=None)

    options = command(stream, _storage_options, _coin_options)
    options.add_argument(
        "job", choices=("ingest", *SNAPSHOT_STREAMS, "watchlist-alerts")
    )
    options.add_argument("folder")
    options.add_argument(
        "--checkpoint", required=True, help="shared folder for the progress"
    )
    options.add_argument(
        "--interval", help="such as '1 minute'; by default, catch up and end"
    )

    options = command(query, _output_options)
    options.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    options.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("snapmart").setLevel(logging.INFO)
    args.handler(build_session(args.master), args)
