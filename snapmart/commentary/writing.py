"""Generate commentary with a chat model and persist the responses.

Model calls cost money and Spark recomputes lazy plans on every action, so responses are
written to the commentary table immediately and read back from there.
"""

import logging
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    sha2,
    when,
    xxhash64,
)

from snapmart.commentary.prompts import (
    build_commentary_prompts,
    build_rank_move_prompts,
    build_watchlist_prompts,
)
from snapmart.operators.joins import lookup_join
from snapmart.session import materialize_with_metric
from snapmart.sources.chat import ChatModel
from snapmart.sources.warehouse import Warehouse
from snapmart.tables import COMMENTARY

log = logging.getLogger(__name__)

SYSTEM_MESSAGE = (
    "You edit a newsletter on coin markets. Be brief, and use only the figures given."
)
MAX_TOKENS = 400
# Responses are committed in batches of about this size, so an interrupted job loses at most one batch.
CALLS_PER_BATCH = 50_000


def generate_commentary(
    prompts: DataFrame,
    model: ChatModel | None,
    max_tokens: int = MAX_TOKENS,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Add ``model``, ``commentary``, ``cut_short``, ``error`` and ``generated_at`` to prompts.

    The model is called eagerly, once per distinct ``prompt``. A failed call records its exception
    in ``error`` without affecting other calls. If ``model`` is None, all rows are returned with
    the new columns set to null.
    """
    response_schema = "model string, commentary string, cut_short boolean, error string"
    if model is None:
        empty_df = prompts.sparkSession.createDataFrame(
            [], f"{response_schema}, generated_at timestamp"
        )
        return prompts.unionByName(empty_df, allowMissingColumns=True)

    def call_model(prompt: str) -> tuple:
        try:
            text, is_truncated = model.complete(SYSTEM_MESSAGE, prompt, max_tokens)
            return (
                model.name,
                text.encode(errors="replace").decode(),
                bool(is_truncated),
                None,
            )
        except Exception as exc:
            return model.name, None, None, ascii(exc)

    @arrow_udf(response_schema)
    def call_model_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        string_type = pa.string()
        response_type = pa.struct(
            dict(
                model=string_type,
                commentary=string_type,
                cut_short=pa.bool_(),
                error=string_type,
            )
        )
        for batch in batches:
            yield pa.array(
                [call_model(prompt) for prompt in batch.to_pylist()], response_type
            )

    # Prompts are small but model calls are slow, so set the partition count explicitly, not by data size.
    num_partitions = (
        parallel_calls or prompts.sparkSession.sparkContext.defaultParallelism
    )
    distinct_prompts = (
        prompts.select("prompt").distinct().repartition(num_partitions, "prompt")
    )
    with_responses = distinct_prompts.withColumn(
        "answer", call_model_udf.asNondeterministic()("prompt")
    )
    responses = with_responses.select(
        "prompt", "answer.*", current_timestamp().alias("generated_at")
    )
    responses, failure_count = materialize_with_metric(responses, count("error"))
    if failure_count:
        log.warning("%d calls to %s failed", failure_count, model.name)
    return lookup_join(prompts, responses, ["prompt"])


def append_commentary(warehouse: Warehouse, responses: DataFrame, topic: str) -> int:
    """Append responses under ``topic``, filling missing columns with null; return the row count."""
    empty_df = warehouse.read(COMMENTARY).limit(0)
    rows = empty_df.unionByName(
        responses.withColumn("topic", lit(topic)), allowMissingColumns=True
    )
    return warehouse.append(COMMENTARY, rows)


def read_stored_commentary(warehouse: Warehouse, topic: str) -> DataFrame:
    """Read the stored commentary for a topic, excluding failed calls."""
    return warehouse.read(COMMENTARY).filter(
        (col("topic") == topic) & isnotnull("commentary")
    )


def get_or_generate_commentary(
    warehouse: Warehouse,
    topic: str,
    prompts: DataFrame,
    model: ChatModel | None,
    calls_per_wave: int = CALLS_PER_BATCH,
) -> DataFrame:
    """Return the prompts with ``model`` and the stored ``commentary``, generating any that is missing.

    A prompt that this model has already answered for the same date and watchlist is not sent again,
    so a rerun only calls the model for failed calls, uncommitted batches and changed data.
    """
    if model is None:
        return generate_commentary(prompts, None).select(
            *prompts.columns, "model", "commentary"
        )
    join_keys = [
        key for key in ("snapshot_date", "watchlist_id") if key in prompts.columns
    ]
    join_keys += ["prompt_digest", "model"]
    key_columns = {"prompt_digest": sha2("prompt", 256), "model": lit(model.name)}
    stored_keys = (
        read_stored_commentary(warehouse, topic)
        .select(*join_keys, lit(True).alias("known"))
        .distinct()
    )
    flagged, pending_count = materialize_with_metric(
        lookup_join(prompts.withColumns(key_columns), stored_keys, join_keys),
        count(when(isnull("known"), 1)),
    )
    all_prompts = flagged.drop("known")
    pending_prompts = flagged.filter(isnull("known")).drop("known")
    num_batches = math.ceil(pending_count / calls_per_wave)
    for batch_index in range(num_batches):
        batch = pending_prompts.filter(
            pmod(xxhash64("prompt_digest"), lit(num_batches)) == batch_index
        )
        stored_count = append_commentary(
            warehouse, generate_commentary(batch.drop("model"), model), topic
        )
        log.info(
            "%s: stored %d replies in wave %d of %d",
            topic,
            stored_count,
            batch_index + 1,
            num_batches,
        )

    earliest_commentary = min_by("commentary", "generated_at").alias("commentary")
    responses = (
        read_stored_commentary(warehouse, topic)
        .groupBy(*join_keys)
        .agg(earliest_commentary)
    )
    return lookup_join(all_prompts, responses, join_keys).drop("prompt_digest")


def write_daily_commentary(
    warehouse: Warehouse, rows: DataFrame, model: ChatModel | None
) -> DataFrame:
    """Write commentary on the top coins of each ``snapshot_date`` in ``rows``."""
    return get_or_generate_commentary(
        warehouse, "daily", build_commentary_prompts(rows), model
    )


def write_rank_move_commentary(
    warehouse: Warehouse, summary: DataFrame, model: ChatModel | None
) -> DataFrame:
    """Write commentary on the prices and rank changes of the top coins in the daily summary."""
    return get_or_generate_commentary(
        warehouse, "rank_moves", build_rank_move_prompts(summary), model
    )


def write_watchlist_commentary(
    warehouse: Warehouse,
    summary: DataFrame,
    watchlists: DataFrame,
    model: ChatModel | None,
) -> DataFrame:
    """Write commentary on each watchlist that has a coin in the daily summary."""
    return get_or_generate_commentary(
        warehouse, "watchlists", build_watchlist_prompts(summary, watchlists), model
    )
