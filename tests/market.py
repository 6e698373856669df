"""Sample market data for six coins over four days, small enough to verify by hand."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from snapmart.schemas import SNAPSHOT_SCHEMA
from tests.hostile_data import arrow_table

FEB_28 = date(2024, 2, 28)
FEB_29 = date(2024, 2, 29)
MAR_01 = date(2024, 3, 1)
MAR_02 = date(2024, 3, 2)
MAR_03 = date(2024, 3, 3)


def at(text: str) -> datetime:
    """Parse 'MM-DD HH:MM' as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=timezone.utc)


def quote(
    coin_id, fetched, price=1.0, cap=1.0, rank=1, change=0.0, name=None, loaded=None
) -> tuple:
    """Build one ``coin_snapshots`` row."""
    name_and_symbol = (
        (name or coin_id.title(), coin_id[:3]) if coin_id else (name, None)
    )
    return (
        coin_id,
        *name_and_symbol,
        price,
        cap,
        rank,
        1.0,
        change,
        at(fetched),
        at(loaded or fetched),
    )


MARKET_SNAPSHOTS = [
    # Has two snapshots on some days, straddles midnight, and ends by returning to an earlier rank.
    quote("alpha", "02-28 08:00", 100, 1000, 2, 0.5),
    quote("alpha", "02-28 23:59:59.999999", 110, 1100, 1, 1),
    quote("alpha", "02-29 00:00", 120, 1200, 1, 2),
    quote("alpha", "03-01 12:00", 90, 900, 2, -25),
    quote("alpha", "03-03 06:00", 125, 1250, 1, 3),
    quote("alpha", "03-03 12:00", 130, 1300, 1, 4),
    # Misses a day and is renamed.
    quote("beta", "02-28 12:00", 10.5, 1050, 2, 0),
    quote("beta", "03-01 12:00", 10, 1000, 1, 1.5),
    quote("beta", "03-03 12:00", 9, 900, 2, -10, name="Beta Two"),
    # Has a null rank for two days.
    quote("gamma", "02-28 12:00", 1, 50, 5, 0),
    quote("gamma", "02-29 12:00", 1, None, None, 0),
    quote("gamma", "03-01 12:00", 1, None, None, 0),
    quote("gamma", "03-03 12:00", 1.25, 62.5, 5, 25),
    # Has no snapshots after the first day.
    quote("delta", "02-28 12:00", 0.5, 5, 9, -1),
    # Keeps its rank across a date gap, and ties with alpha on price change.
    quote("kappa", "02-28 12:00", 2, 20, 7, 0),
    quote("kappa", "02-29 12:00", 3, 30, 6, 50),
    quote("kappa", "03-03 12:00", 3, 30, 6, 4),
    # First appears on the last day, with null market cap, rank and price change.
    quote("omega", "03-03 12:00", 0.25, None, None, None),
]

EXPECTED_HISTORY = [
    ("alpha", 1, FEB_28, MAR_01, False),
    ("alpha", 2, MAR_01, MAR_03, False),
    ("alpha", 1, MAR_03, None, True),
    ("beta", 2, FEB_28, MAR_01, False),
    ("beta", 1, MAR_01, MAR_03, False),
    ("beta", 2, MAR_03, None, True),
    ("gamma", 5, FEB_28, MAR_01, False),
    ("gamma", None, MAR_01, MAR_03, False),
    ("gamma", 5, MAR_03, None, True),
    ("delta", 9, FEB_28, None, True),
    ("kappa", 7, FEB_28, FEB_29, False),
    ("kappa", 6, FEB_29, None, True),
    ("omega", None, MAR_03, None, True),
]

EXPECTED_SUMMARY = [
    ("alpha", "Alpha", "alp", MAR_03, 130.0, 1300.0, 1, 4.0, MAR_03, 2),
    ("beta", "Beta Two", "bet", MAR_03, 9.0, 900.0, 2, -10.0, MAR_03, 1),
    ("gamma", "Gamma", "gam", MAR_03, 1.25, 62.5, 5, 25.0, MAR_03, None),
    ("kappa", "Kappa", "kap", MAR_03, 3.0, 30.0, 6, 4.0, FEB_29, 7),
    ("omega", "Omega", "ome", MAR_03, 0.25, None, None, None, MAR_03, None),
]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = SNAPSHOT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, using the snapshot schema by default."""
    return spark.createDataFrame(arrow_table(rows, schema))
