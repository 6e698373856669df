"""A single entry point for all panels on a dashboard page."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from snapmart.commentary.prompts import build_commentary_prompts
from snapmart.functions.numbers import desc_nans_last, total
from snapmart.operators.ordered import (
    COPY_NUMBER_COLUMN,
    with_copy_number,
    with_row_number,
)
from snapmart.reports import boards, days
from snapmart.schemas import RAW_COLUMNS, SNAPSHOT_ORDER
from snapmart.session import materialize

_POSITION_COLUMNS = ("rank_position", "cap_position", "change_position")


def with_leaderboard_positions(day_df: DataFrame) -> DataFrame:
    """Add each row's position by rank, by market cap and by 24-hour change.

    Each row is exploded into one entry per ordering, so one distributed sort computes all three.
    """
    df = with_copy_number(day_df)
    exploded = df.withColumn("order", explode(lit(list(_POSITION_COLUMNS))))
    by_rank, by_cap, by_change = (col("order") == name for name in _POSITION_COLUMNS)
    rank = when(by_rank, col("market_cap_rank"))
    metric = when(by_cap, col("market_cap")).when(by_change, col("price_change_24h"))
    order = [
        rank.asc_nulls_last(),
        desc_nans_last(metric),
        "coin_id",
        *SNAPSHOT_ORDER,
        COPY_NUMBER_COLUMN,
    ]
    positions = (
        F.max(when(col("order") == name, col("position"))) for name in _POSITION_COLUMNS
    )
    return (
        with_row_number(exploded, ["order"], order)
        .groupBy(*df.columns)
        .agg(
            *(
                position.alias(name)
                for position, name in zip(positions, _POSITION_COLUMNS)
            )
        )
        .drop(COPY_NUMBER_COLUMN)
    )


@dataclass(frozen=True)
class Dashboard:
    """Lazily computed dashboard panels for one ``day``, which defaults to the latest.

    The 'raw' grain includes every snapshot of the day, so a coin fetched twice is counted twice.
    Panels are empty if the history is empty or the day has no snapshots.
    """

    snapshots: DataFrame
    day: date | None = None
    grain: days.Grain = "daily"

    # Maps each panel to the sort columns that define its display order.
    PANELS = {
        "dates": ["position"],
        "scorecard": ["snapshot_date"],
        "trend": ["coin_name", "position"],
        "report": ["rank_position"],
        "comparison": ["position"],
        "movers": ["position"],
        "prompt": ["snapshot_date"],
    }

    @cached_property
    def rows(self) -> DataFrame:
        """The selected day's rows, materialized once and shared across panels."""
        return materialize(days.snapshot_on(self.snapshots, self.day, self.grain))

    @cached_property
    def dates(self) -> DataFrame:
        """The available dates, newest first."""
        return days.available_dates(self.snapshots)

    @cached_property
    def scorecard(self) -> DataFrame:
        """The day's total market cap, with a formatted USD label."""
        return days.total_market_cap(self.rows)

    @cached_property
    def trend(self) -> DataFrame:
        """The price series over all days, regardless of the selected day."""
        return boards.price_trend(self.snapshots)

    @cached_property
    def report(self) -> DataFrame:
        """The day's rows with their three leaderboard positions and the total market cap."""
        day_total = (
            self.rows.agg(total("market_cap")).scalar().alias("total_market_cap")
        )
        ranked = with_leaderboard_positions(self.rows)
        return ranked.select(
            "snapshot_date", *RAW_COLUMNS, *_POSITION_COLUMNS, day_total
        )

    @cached_property
    def comparison(self) -> DataFrame:
        """The data for the market cap bar chart."""
        position = col("cap_position").alias("position")
        return self.report.select("snapshot_date", position, *boards.COMPARISON_COLUMNS)

    @cached_property
    def movers(self) -> DataFrame:
        """The table of gainers and losers."""
        position = col("change_position").alias("position")
        return self.report.select("snapshot_date", position, *boards.MOVER_COLUMNS)

    @cached_property
    def prompt(self) -> DataFrame:
        """The prompt for the day's commentary."""
        return build_commentary_prompts(self.rows)
