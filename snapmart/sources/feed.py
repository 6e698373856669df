"""Paginated market feed source with a pluggable transport."""

import urllib.error
import urllib.request
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct, xxhash64

from snapmart.session import materialize

PAGE_SIZE = 100
REQUEST_COLUMNS = ("run_id", "watchlist_id", "page", "per_page", "ids")


class PageResponse(NamedTuple):
    """The response to one page request. Status and body are None if the connection failed."""

    received_at: datetime | None
    http_status: int | None
    body: str | None


class Transport(Protocol):
    """Fetches the page for one request: a row with at least the :data:`REQUEST_COLUMNS`."""

    def __call__(self, request: Mapping) -> PageResponse: ...


@dataclass(frozen=True)
class HttpTransport:
    """Fetches quotes for a request's ids from an HTTP markets endpoint."""

    url: str
    currency: str = "usd"
    timeout_seconds: float = 30.0
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def address(self, request: Mapping) -> str:
        """Build the request URL. A request's ids fit on one page, so ``page`` is always 1."""
        # Query parameters defined by the feed API.
        query = {
            "vs_currency": self.currency,
            "ids": request["ids"],
            "order": "market_cap_desc",
            "per_page": request["per_page"],
            "page": 1,
        }
        return f"{self.url}?{urlencode(query)}"

    def __call__(self, request: Mapping) -> PageResponse:
        http_request = urllib.request.Request(
            self.address(request), headers=dict(self.headers)
        )
        try:
            status, body = self._exchange(http_request)
        except (OSError, HTTPException):
            status = body = None
        return PageResponse(datetime.now(timezone.utc), status, body)

    def _exchange(self, http_request: urllib.request.Request) -> tuple[int, str]:
        try:
            response = urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            )
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")


def market_feed_scan(
    requests: DataFrame, transport: Transport, parallel_calls: int | None = None
) -> DataFrame:
    """Fetch one page per request on the executors, and return the responses.

    The result has the columns of the recorded ``feed_responses`` table, so ingestion treats live
    and recorded pages alike. It is materialized eagerly, so later actions never refetch pages.
    """
    page_type = pa.struct(
        {
            "received_at": pa.timestamp("us", "UTC"),
            "http_status": pa.int32(),
            "body": pa.string(),
        }
    )

    @arrow_udf("received_at timestamp, http_status int, body string")
    def fetch_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [transport(request) for request in batch.to_pylist()], page_type
            )

    num_partitions = (
        parallel_calls or requests.sparkSession.sparkContext.defaultParallelism
    )
    responses = requests.repartition(num_partitions, "run_id", "page").select(
        xxhash64("run_id", "page").alias("response_id"),
        "run_id",
        "watchlist_id",
        "page",
        "per_page",
        fetch_pages.asNondeterministic()(struct(*requests.columns)).alias("fetched"),
    )
    return materialize(responses.select("*", "fetched.*").drop("fetched"))
