"""The end-to-end daily pipeline, from feed responses to a published summary and its commentary."""

from pyspark.sql import DataFrame

from snapmart.commentary.writing import write_rank_move_commentary
from snapmart.ingest.feed import ingest_responses
from snapmart.ingest.raw import LoadReport, append_snapshots
from snapmart.plans.refresh import read_summary, refresh_all
from snapmart.sources.chat import ChatModel
from snapmart.sources.warehouse import Warehouse

BACKFILL_LOAD_ID = "backfill"


def feed_to_summary(
    warehouse: Warehouse,
    responses: DataFrame,
    model: ChatModel | None,
    backfill: DataFrame | None = None,
) -> LoadReport:
    """Ingest the responses, rebuild all models, publish the summary and store its commentary.

    ``backfill`` seeds the raw table with historical snapshots. Every stage is idempotent:
    a retry does not lose or duplicate feed runs, or pay for the same chat completion twice.
    """
    if backfill is not None:
        append_snapshots(warehouse, backfill, BACKFILL_LOAD_ID)
    report = ingest_responses(warehouse, responses)
    refresh_all(warehouse)
    write_rank_move_commentary(warehouse, read_summary(warehouse), model)
    return report
