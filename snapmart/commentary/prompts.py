"""Build prompts consisting of an instruction, a blank line and a table with one row per coin.

Each prompt is limited to one page of top-ranked coins, which bounds the rows collected per group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from snapmart.ingest.watchlists import explode_members
from snapmart.operators.joins import lookup_join
from snapmart.operators.ranking import top_n_per_group
from snapmart.reports.boards import rank_sort_order
from snapmart.schemas import SNAPSHOT_ORDER
from snapmart.sources.chat import CELL_SEPARATOR
from snapmart.sources.feed import PAGE_SIZE

MOVERS_PROMPT_TEMPLATE = (
    "The table lists coins in order of market cap rank, as they stood on {date}. "
    "Turn it into 3 to 4 sentences for a market newsletter, and name the notable movers, "
    "above all the top gainer and the top loser."
)
RANK_MOVES_PROMPT_TEMPLATE = (
    "The table lists coins in order of market cap rank, as they stood on {date}, each with "
    "its last change of rank. Turn it into a short commentary for a market newsletter, "
    "and mention the rank changes that matter."
)


def _format_cell(value: Column) -> Column:
    single_line = regexp_replace(value.cast("string"), r"\R", " ")
    return coalesce(single_line, lit("n/a"))


def _quote_cells() -> dict[str, Column]:
    return {
        "name": col("coin_name"),
        "symbol": col("symbol"),
        "price_usd": col("price_usd"),
        "rank": col("market_cap_rank"),
        "change_24h_percent": col("price_change_24h"),
    }


def _concat_ordered(text: Column, separator: str) -> Column:
    """Concatenate a group's non-null strings in ``position`` order, or return '' if it has none."""
    sorted_entries = sort_array(collect_list(struct("position", text.alias("text"))))
    return array_join(sorted_entries["text"], separator)


def _build_prompts(
    top_coins: DataFrame,
    group_keys: Sequence[str],
    template: str,
    cells: Mapping[str, Column],
    **id_columns: Column,
) -> DataFrame:
    """Build one prompt per group, plus a comma-separated list for each of ``id_columns``."""
    instruction = replace(
        lit(template), lit("{date}"), _format_cell(col("snapshot_date"))
    )
    header = lit(f"\n\n{CELL_SEPARATOR.join(cells)}\n")
    lines = _concat_ordered(
        concat_ws(CELL_SEPARATOR, *map(_format_cell, cells.values())), "\n"
    )
    return top_coins.groupBy(*group_keys).agg(
        count("*").alias("coin_count"),
        *(_concat_ordered(ids, ",").alias(name) for name, ids in id_columns.items()),
        concat(instruction, header, lines).alias("prompt"),
    )


def build_commentary_prompts(
    snapshots: DataFrame,
    template: str = MOVERS_PROMPT_TEMPLATE,
    max_rows: int = PAGE_SIZE,
) -> DataFrame:
    """Build one prompt per ``snapshot_date`` from that day's top-ranked coins."""
    order_by = [rank_sort_order(), "coin_id", *SNAPSHOT_ORDER]
    top_coins = top_n_per_group(snapshots, ["snapshot_date"], order_by, max_rows)
    ids = coalesce("coin_id", lit(""))
    return _build_prompts(
        top_coins, ["snapshot_date"], template, _quote_cells(), coin_ids=ids
    )


def build_rank_move_prompts(
    summary: DataFrame,
    template: str = RANK_MOVES_PROMPT_TEMPLATE,
    max_rows: int = PAGE_SIZE,
) -> DataFrame:
    """Build a prompt listing the daily summary's top-ranked coins and their rank changes."""
    quotes = summary.withColumnRenamed("full_date", "snapshot_date")
    top_coins = top_n_per_group(quotes, [], [rank_sort_order(), "coin_id"], max_rows)
    rank = col("market_cap_rank")
    previous_rank = col("previous_rank")
    coin_id = col("coin_id")
    climbed = rank < previous_rank
    fell = rank > previous_rank
    prefix = when(climbed, "climbed from ").when(fell, "fell from ")
    rank_change = concat(
        prefix,
        _format_cell(previous_rank),
        lit(" on "),
        _format_cell(col("rank_changed_on")),
    )
    cells = {**_quote_cells(), "rank_change": coalesce(rank_change, lit("none"))}
    movers = {"climbers": when(climbed, coin_id), "fallers": when(fell, coin_id)}
    return _build_prompts(top_coins, ["snapshot_date"], template, cells, **movers)


def build_watchlist_prompts(
    summary: DataFrame,
    watchlists: DataFrame,
    template: str = MOVERS_PROMPT_TEMPLATE,
    max_rows: int = PAGE_SIZE,
) -> DataFrame:
    """Build one prompt per watchlist from its summary rows. Identical rows give identical prompts."""
    quotes = summary.withColumnRenamed("full_date", "snapshot_date")
    member_quotes = lookup_join(
        explode_members(watchlists), quotes, ["coin_id"], "inner"
    )
    top_coins = top_n_per_group(
        member_quotes, ["watchlist_id"], [rank_sort_order(), "coin_id"], max_rows
    )
    group_keys = ["watchlist_id", "snapshot_date"]
    return _build_prompts(
        top_coins, group_keys, template, _quote_cells(), listed_ids=col("coin_id")
    )
