"""Extract claims about price movements from commentary text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    coalesce,
    col,
    concat,
    flatten,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    transform,
    translate,
    when,
)

from snapmart.functions.columns import ColumnOrName

# Regex patterns for words that indicate the direction of a price movement.
RISING_PATTERN = (
    "add(?:ed|s)|advance[ds]?|climb(?:ed|ing|s)?|gain(?:ed|ing|s)?|higher|increase[ds]?|"
    "jump(?:ed|ing|s)?|rall(?:ied|ies|y)|rebound(?:ed|s)?|recover(?:ed|s|y)|ris(?:e[ns]?|ing)|rose|"
    "soar(?:ed|ing|s)|surge[ds]?|up"
)
FALLING_PATTERN = (
    "decline[ds]?|decrease[ds]?|dip(?:ped|s)?|down|drop(?:ped|ping|s)?|ease[ds]|fall(?:en|ing|s)?|"
    "fell|(?:gave|gives) (?:back|up)|los(?:es|ing|s|t)|lower|plunge[ds]?|retreat(?:ed|s)?|sank|"
    "sheds?|sinks|slid(?:es?|ing)?|slip(?:ped|s)|slump(?:ed|s)?|tumble[ds]?"
)
# Words allowed between a coin and its direction word, and between that word and the percentage.
LINKING_WORD_PATTERN = "a|also|an|closed|ended|had|has|is|moved|posted|posts|saw|traded|was|went|which|with"
QUALIFIER_PATTERN = (
    r"a further|about|almost|another|around|by|just|more than|of|over|some|\w+ly"
)

_DIRECTION_PATTERN = rf"\b({RISING_PATTERN}|{FALLING_PATTERN})\b"
_PERCENT_PATTERN = r"([+-]?)(\d[\d,]*(?:\.\d+)?|\.\d+) ?(?:%|percent)"
# A direction word may also follow the percentage ('a 20% loss'), unless it starts the next claim.
_DIRECTION_SUFFIX_PATTERN = rf"(?: (?:{RISING_PATTERN}|{FALLING_PATTERN})\b(?! (?:from|(?:(?:{QUALIFIER_PATTERN}) )*[+-]?\d)))?"
_NUMERIC_CLAIM_PATTERN = rf"{_DIRECTION_PATTERN}(?: (?:{QUALIFIER_PATTERN}))* {_PERCENT_PATTERN}|{_PERCENT_PATTERN}{_DIRECTION_SUFFIX_PATTERN}"
_DIRECTION_ONLY_PATTERN = rf"{_DIRECTION_PATTERN}(?: \w+ly\b)?"


def _normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text, strip Markdown emphasis, and normalize minus signs and whitespace."""
    return regexp_replace(
        translate(lower(text), "\N{MINUS SIGN}*_`", "-"), r"(?U)\s+", " "
    )


def words(text: ColumnOrName) -> Column:
    """Normalize text to lowercase, space-prefixed words so ``endswith`` matches whole words."""
    normalized = regexp_replace(concat(lit(" "), lower(text)), r"[^\p{L}\p{N}]+", " ")
    return rtrim(normalized)


def _split_statements(text: Column, pattern: str) -> Column:
    """Pair each matched ``statement`` with the text ``before`` it, and the remainder with null."""
    matches = regexp_extract_all(text, lit(pattern), 0)
    return arrays_zip(split(text, pattern).alias("before"), matches.alias("statement"))


def extract_claims(commentary: DataFrame) -> DataFrame:
    """Return one row per percentage, and one per direction word that has no percentage.

    The ``commentary`` column is replaced by ``claim_no``, ``statement`` and ``lead_in``, the
    preceding :func:`words`, which end with the claim's subject. ``direction`` is 1 or -1, 0 if the
    direction word and the sign conflict, and null if both are missing. Numeric claims also have a
    signed ``stated_change`` and a ``rounding`` tolerance based on the number of decimal places.
    """
    passthrough_cols = [name for name in commentary.columns if name != "commentary"]
    segments = transform(
        _split_statements(_normalize_text("commentary"), _NUMERIC_CLAIM_PATTERN),
        lambda segment: array_append(
            _split_statements(segment["before"], _DIRECTION_ONLY_PATTERN), segment
        ),
    )
    statements = F.filter(
        flatten(segments), lambda segment: isnotnull(segment["statement"])
    )
    claims = commentary.select(
        *passthrough_cols, posexplode(statements).alias("index", "piece")
    )
    statement = col("piece.statement")
    keyword = regexp_extract(statement, _DIRECTION_PATTERN, 1)
    sign, number_text = (
        regexp_extract(statement, _PERCENT_PATTERN, group) for group in (1, 2)
    )
    keyword_direction = when(keyword.rlike(f"^(?:{FALLING_PATTERN})$"), -1).when(
        keyword != "", 1
    )
    sign_direction = when(sign == "-", -1).when(sign == "+", 1)
    magnitude = translate(number_text, ",", "").try_cast("double")
    decimal_places = length(regexp_extract(number_text, r"\.(\d+)", 1))
    return claims.select(
        *passthrough_cols,
        (col("index") + 1).cast("long").alias("claim_no"),
        statement,
        when(keyword_direction != sign_direction, 0)
        .otherwise(coalesce(keyword_direction, sign_direction))
        .alias("direction"),
        (coalesce(sign_direction, keyword_direction) * magnitude).alias(
            "stated_change"
        ),
        when(magnitude.isNotNull(), F.pow(10, -decimal_places) / 2).alias("rounding"),
        words("piece.before").alias("lead_in"),
    )


def strip_linking_words(lead_in: ColumnOrName) -> Column:
    """Strip trailing linking words so the lead-in ends with the claim's subject."""
    return regexp_replace(lead_in, f"(?: (?:{LINKING_WORD_PATTERN}))+$", "")
