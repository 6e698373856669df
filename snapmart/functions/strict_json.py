"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` ignores trailing content after the first value, accepts an object
where an array is expected, and returns null for a field with a type mismatch. A load that
must reject such input needs to distinguish it from valid input, preferably in a single parse.

The text is therefore parsed as the middle element of an array, between two sentinels that
contain its hash. Both sentinels parse at their expected positions only if the text is exactly
one JSON value, and the corrupt-record column reports any type mismatch.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    ltrim,
    struct,
    transform,
    when,
    xxhash64,
)

from snapmart.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_with_sentinels(
    text: ColumnOrName,
    data_type: str,
    sentinel_template: str,
    read_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse the text as ``data_type`` into a struct's ``value`` field; return null if parsing fails."""
    digest = xxhash64(text).cast("string")
    prefix, suffix = sentinel_template.split("?")
    sentinel = concat(lit(prefix), digest, lit(suffix))
    document = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        document,
        f"items array<{data_type}>, misfit string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )

    def extract_value(result: Column) -> Column:
        first, value, last = (get(result["items"], index) for index in range(3))
        sentinels_match = (read_sentinel(first) == digest) & (
            read_sentinel(last) == read_sentinel(first)
        )
        return when(
            sentinels_match & result["misfit"].isNull(), struct(value.alias("value"))
        )

    # Bind the result to a lambda variable so that repeated references don't repeat the parse.
    return transform(array(parsed), extract_value)[0]


def is_json(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one complete JSON value. Never null."""
    return _parse_with_sentinels(
        text, "string", "?", lambda sentinel: sentinel
    ).isNotNull()


def starts_with_bracket(text: ColumnOrName, bracket: str) -> Column:
    """Return whether JSON text starts with the given bracket, ignoring leading whitespace."""
    return ltrim(text, lit(" \t\r\n")).startswith(bracket)


def parse_object(text: ColumnOrName, schema: str) -> Column:
    """Parse a single JSON object into a struct; return null for other input or a type mismatch.

    Missing keys become null, extra keys are ignored, and string fields accept any value as JSON text.
    """
    struct_type = f"struct<{schema}, _seal string>"
    parsed = _parse_with_sentinels(
        text, struct_type, '{"_seal":?}', lambda sentinel: sentinel["_seal"]
    )
    return parsed["value"]


def parse_objects(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON array of objects with the rules of :func:`parse_object`; return null if any is invalid."""
    array_type = f"array<struct<{schema}, _seal string>>"
    parsed = _parse_with_sentinels(
        text, array_type, '[{"_seal":?}]', lambda sentinel: get(sentinel, 0)["_seal"]
    )
    valid_arrays = F.filter(
        array(parsed["value"]), lambda items: forall(items, isnotnull)
    )
    return get(valid_arrays, 0)


def parse_leniently(text: ColumnOrName, data_type: str) -> Column:
    """Parse standard JSON syntax, converting values with a type mismatch to null."""
    return from_json(text, data_type, _STRICT_JSON_OPTIONS)
