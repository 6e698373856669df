"""Date and time expressions. Days and hours are UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    date_add,
    date_from_unix_date,
    dayofmonth,
    format_string,
    lit,
    make_date,
    pmod,
    regexp_replace,
    rpad,
    split,
    timestamp_micros,
    to_timestamp_ltz,
    transform,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from snapmart.functions.columns import ColumnOrName

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO 8601 timestamp patterns: the common format, which Spark can cast, and the general one. The
# latter captures the year; month and day, day of year, or week and weekday; hour, minute, second;
# a fraction of the last time component present; and the time zone.
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)\z"
_COMMON_TIMESTAMP_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{_TIMEZONE_PATTERN}"
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(?:(\d\d)-?(\d\d)|(\d{3})|W(\d\d)-?([1-7]))"
    rf"T(\d\d)(?::?(\d\d)(?::?(\d\d))?)?(?:[.,](\d+))?{_TIMEZONE_PATTERN}"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(ts: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by an exact offset, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def time_bucket(ts: ColumnOrName, width: timedelta) -> Column:
    """Return a timestamp's bucket index: time since the Unix epoch, floor-divided by ``width``."""
    epoch_micros = unix_micros(ts)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp or timestamp string."""
    return date_from_unix_date(time_bucket(to_timestamp_ltz(ts), DAY).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(time_bucket(ts, HOUR) * to_micros(HOUR))


def day_start(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_micros(unix_date(day).cast("long") * to_micros(DAY))


def with_snapshot_date(df: DataFrame, ts: str = "fetched_at") -> DataFrame:
    """Add the UTC date of ``ts`` as ``snapshot_date``, unless that partition column already exists."""
    return (
        df
        if "snapshot_date" in df.columns
        else df.withColumn("snapshot_date", utc_day(ts))
    )


def with_date_parts(df: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Add the ``year``, ``month`` and ``day`` of a date column."""
    extractors = {"year": F.year, "month": F.month, "day": dayofmonth}
    return df.withColumns(
        {name: extract(date_col).cast("long") for name, extract in extractors.items()}
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp in calendar, ordinal or week date format; return null if invalid.

    A time zone is required, since the result would otherwise depend on the session time zone.
    """
    fields = regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, " ".join(f"${group}" for group in range(1, 12))
    )
    return when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text.try_cast("timestamp")).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        transform(array(split(fields, " ")), _timestamp_from_fields)[0],
    )


def _timestamp_from_fields(fields: Column) -> Column:
    year, month, day, day_of_year, week, weekday, hour, minute, second = (
        fields[index].try_cast("int") for index in range(9)
    )
    january_4 = make_date(year, lit(1), lit(4))
    ordinal_date = date_add(january_4, day_of_year - 4)
    week_thursday = date_add(january_4, 7 * week - 4 - F.weekday(january_4))
    date_str = (
        when(month.isNotNull(), format_string("%04d-%02d-%02d", year, month, day))
        .when(F.year(ordinal_date) == year, ordinal_date.cast("string"))
        .when(
            F.year(week_thursday) == year,
            date_add(week_thursday, weekday - 4).cast("string"),
        )
    )
    time_str = format_string(
        "T%02d:%02d:%02d", hour, zeroifnull(minute), zeroifnull(second)
    )
    base_ts = concat(date_str, time_str, fields[10]).try_cast("timestamp")
    seconds_per_unit = (
        when(second.isNotNull(), 1).when(minute.isNotNull(), 60).otherwise(3600)
    )
    fraction_picos = rpad(fields[9], 12, "0").cast("long") * seconds_per_unit
    fraction_micros = call_function("div", fraction_picos, lit(10**6))
    return timestamp_micros(unix_micros(base_ts) + fraction_micros)
