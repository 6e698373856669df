"""Serve feed requests from recorded responses, for offline runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from snapmart.operators.ranking import latest_per_key
from snapmart.sources.feed import PageResponse, market_feed_scan

_PAGE_KEY = ["watchlist_id", "per_page", "page"]


def _recorded_page(request: Mapping) -> PageResponse:
    return (
        PageResponse(**request["recorded"])
        if request["recorded"]
        else PageResponse(None, None, None)
    )


def replay_feed(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Scan the feed using the latest recorded response for each requested watchlist page.

    Requests are left-joined to the recordings. An unmatched request gets a null response, like a
    failed connection.
    """
    latest = latest_per_key(responses, _PAGE_KEY, ["received_at", "response_id"])
    recorded = latest.select(
        *_PAGE_KEY, struct(*PageResponse._fields).alias("recorded")
    )
    return market_feed_scan(requests.join(recorded, _PAGE_KEY, "left"), _recorded_page)
