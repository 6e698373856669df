"""Test column expressions against their plain Python equivalents."""

import json
import math
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from snapmart.functions.dates import DAY, day_start, shift_timestamp, utc_day, utc_hour
from snapmart.functions.numbers import (
    correlation,
    format_usd,
    is_finite,
    is_positive,
    total,
)
from snapmart.functions.strict_json import is_json, parse_object, parse_objects
from tests.compare import assert_same_rows, collect_rows
from tests.market import create_df


def test_date_functions_use_utc_regardless_of_session_timezone(scattered):
    timestamps = [
        datetime(2024, 2, 28, 23, 59, 59, 999999),
        datetime(2024, 2, 29),
        datetime(2024, 3, 10, 6, 10),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2999, 12, 31, 23, 59, 59, 999999),
    ]
    df = create_df(
        scattered,
        [(ts.replace(tzinfo=timezone.utc),) for ts in timestamps],
        "ts timestamp",
    )
    assert_same_rows(
        df.select(
            utc_day("ts"),
            utc_hour("ts"),
            day_start(utc_day("ts")),
            shift_timestamp("ts", -DAY),
        ),
        [
            (
                ts.date(),
                datetime(*ts.timetuple()[:4]),
                datetime(*ts.timetuple()[:3]),
                ts - DAY,
            )
            for ts in timestamps
        ],
    )


def test_utc_day_parses_string_with_offset(scattered):
    day = (
        scattered.range(1).select(utc_day(lit("2024-03-01T01:00:00+02:00"))).first()[0]
    )
    assert day.isoformat() == "2024-02-29"


def test_format_usd_rounds_half_to_even(spark):
    amounts = [
        0.0,
        0.5,
        1.5,
        2.5,
        2292.5,
        999.5,
        -1234.5,
        1e15 + 2,
        math.inf,
        -math.inf,
        math.nan,
    ]
    df = create_df(spark, [(amount,) for amount in amounts], "amount double")
    expected = [(amount, f"${amount:,.0f}") for amount in amounts]
    assert_same_rows(df.select("amount", format_usd("amount")), expected)


def test_is_finite_and_is_positive_reject_nan_and_infinity(spark):
    expected = [
        (1e-300, True, True),
        (0.0, True, False),
        (-1.0, True, False),
        (math.inf, False, False),
        (math.nan, False, False),
        (None, None, None),
    ]
    df = create_df(spark, [row[:1] for row in expected], "x double")
    assert_same_rows(df.select("x", is_finite("x"), is_positive("x")), expected)


def test_total_ignores_null_and_nan(spark):
    rows = [
        ("some", 1.0),
        ("some", math.nan),
        ("some", None),
        ("none", math.nan),
        ("none", None),
    ]
    totals_df = (
        create_df(spark, rows, "key string, x double").groupBy("key").agg(total("x"))
    )
    assert_same_rows(totals_df, [("some", 1.0), ("none", 0.0)])


def test_correlation_with_constant_column_is_null(spark):
    rows = [(1.0, -2.0, 0.1), (2.0, -4.0, 0.1), (4.0, -8.0, 0.1)]
    df = create_df(spark, rows, "x double, y double, c double")
    assert_same_rows(
        df.agg(correlation("x", "y"), correlation("x", "c")), [(-1.0, None)]
    )


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-9, 9)
    | st.just(1.5)
    | st.text('a"\\]},é', max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(
        st.sampled_from(["n", "items", "misfit", "_seal"]), children, max_size=3
    ),
    max_leaves=6,
)
# Synthetic corruption: suffixes that could close the parser's JSON wrapper early.
JSON_SUFFIXES = ["", " ", "]", "}", ",", " x", ",1", "]}", ',{"n":1}', '],"items":[{}']


def _try_parse_json(text: str):
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def _matches_schema(value) -> bool:
    return isinstance(value, dict) and type(value.get("n")) in (int, type(None))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(values=st.lists(JSON_VALUES, min_size=15, max_size=15))
def test_strict_parsing_accepts_exactly_what_python_accepts(spark, values):
    documents = [
        json.dumps(variant)
        for value in values
        for variant in (value, [value], [{"n": value}])
    ]
    texts = [text + suffix for text in documents for suffix in JSON_SUFFIXES] + [
        text[:-1] for text in documents
    ]
    result_df = create_df(spark, [(text,) for text in texts], "text string").select(
        "text",
        is_json("text"),
        parse_object("text", "n bigint").isNotNull(),
        parse_objects("text", "n bigint").isNotNull(),
    )
    for text, *actual in collect_rows(result_df):
        is_valid_json, value = _try_parse_json(text)
        is_valid_array = isinstance(value, list) and all(map(_matches_schema, value))
        assert actual == [is_valid_json, _matches_schema(value), is_valid_array], text
