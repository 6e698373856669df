"""Parse and store commentary from recorded chat model replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    get_json_object,
    isnotnull,
    lit,
    schema_of_variant,
    when,
)

from snapmart.commentary.writing import append_commentary, read_stored_commentary
from snapmart.functions.dates import utc_day
from snapmart.functions.strict_json import is_json, starts_with_bracket, parse_leniently
from snapmart.sources.warehouse import Warehouse

TOPIC = "replies"
REPLY_COLUMNS = (
    "reply_id",
    "watchlist_id",
    "snapshot_date",
    "model",
    "commentary",
    "cut_short",
    "generated_at",
)


def extract_first_answers(replies: DataFrame) -> DataFrame:
    """Extract the first choice's text, if any, from each HTTP 200 reply with a valid JSON body."""
    # Keep choices as strings so a schema mismatch in a later one cannot affect parsing the first.
    choices = parse_leniently("body", "choices array<string>")["choices"]
    has_content = isnotnull(get_json_object("body", "$.choices[0].message.content"))
    first_choice = explode(when(is_json("body") & has_content, F.slice(choices, 1, 1)))
    successful_replies = replies.filter(col("http_status") == 200).withColumn(
        "choice", first_choice
    )
    content = parse_leniently("choice", "message struct<content variant>")["message"][
        "content"
    ]
    finish_reason = get_json_object("choice", "$.finish_reason")
    answers = successful_replies.filter(
        schema_of_variant(content) == "STRING"
    ).withColumns(
        {
            "commentary": content.cast("string"),
            "cut_short": finish_reason.eqNullSafe("length"),
            "generated_at": col("received_at"),
        }
    )
    return answers.select(*REPLY_COLUMNS).distinct()


def aggregate_model_usage(replies: DataFrame) -> DataFrame:
    """Count calls, usable and truncated answers, and billed tokens per model and UTC call date."""
    usage = parse_leniently(
        "body", "usage struct<prompt_tokens bigint, completion_tokens bigint>"
    )
    calls = replies.select(
        "reply_id",
        "model",
        utc_day("received_at").alias("call_date"),
        when(is_json("body") & starts_with_bracket("body", "{"), usage["usage"]).alias(
            "usage"
        ),
    )
    answers = extract_first_answers(replies).select("reply_id", "cut_short")
    return (
        calls.distinct()
        .join(answers, "reply_id", "left")
        .groupBy("model", "call_date")
        .agg(
            count("*").alias("call_count"),
            count("cut_short").alias("answer_count"),
            count_if("cut_short").alias("cut_short_count"),
            coalesce(F.sum("usage.prompt_tokens"), lit(0)).alias("prompt_tokens"),
            coalesce(F.sum("usage.completion_tokens"), lit(0)).alias(
                "completion_tokens"
            ),
        )
    )


def append_replies(warehouse: Warehouse, replies: DataFrame) -> int:
    """Append answers not already in the commentary table and return the number of rows added."""
    new_answers = extract_first_answers(replies).join(
        read_stored_replies(warehouse), "reply_id", "left_anti"
    )
    return append_commentary(warehouse, new_answers, TOPIC)


def read_stored_replies(warehouse: Warehouse) -> DataFrame:
    """Read the stored commentary that was extracted from recorded replies."""
    return read_stored_commentary(warehouse, TOPIC).select(*REPLY_COLUMNS)
