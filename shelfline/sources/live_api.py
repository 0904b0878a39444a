"""Fetch pages from live endpoints in parallel, subject to a rate limit.

The catalogue size is unknown until a partial page is returned, so pages are fetched in waves that
double in size. Tasks only log their requests and responses. The request log is persisted before
it is read, so nothing is fetched twice, and ``paging`` then processes it exactly like a recorded
log.
"""

import datetime as dt
import json
import time
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline import schemas
from shelfline.sources.http_rules import asked_wait, decode_body
from shelfline.sources.paging import (
    ENDPOINTS,
    TRANSIENT_STATUSES,
    ExtractError,
    RetryPolicy,
    resolve_pages,
)
from shelfline.workspace import materialize, new_folder, empty_dataframe


class ApiResponse(NamedTuple):
    """An endpoint's response. Status and body are ``None`` on a timeout or connection error."""

    status: int | None = None
    body: str | None = None
    retry_after_seconds: float = 0.0


Transport = Callable[[str, dict[str, int], float], ApiResponse]


def http_transport() -> Transport:
    """Create a transport that GETs a URL with parameters and a timeout, over pooled connections."""
    import requests

    session = requests.Session()

    def get(url: str, params: dict[str, int], timeout_seconds: float) -> ApiResponse:
        try:
            response = session.get(url, params=params, timeout=timeout_seconds)
        except requests.RequestException:
            return ApiResponse()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        delay = asked_wait(response.headers.get("Retry-After"), now)
        _, body = decode_body(response.content, response.headers.get("Content-Type"))
        return ApiResponse(
            response.status_code, body.removeprefix("\ufeff"), delay.total_seconds()
        )

    return get


@dataclass(frozen=True)
class Fetcher:
    """Fetches the pages of a set of runs from their endpoints.

    ``requests_per_second`` is the total across all ``connections``. Run length is unbounded by
    default. Set ``max_pages`` to fail rather than loop forever if a server ignores the offset.
    """

    connections: int = 8
    requests_per_second: float = 5.0
    first_wave_pages: int = 8
    max_wave_pages: int = 1024
    max_pages: int | None = None
    connect: Callable[[], Transport] = http_transport

    def fetch(self, runs: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Fetch pages until every run finishes or fails, and return the request log."""
        spark = runs.sparkSession
        folder = new_folder(spark, "requests")
        reader = spark.read.schema(schemas.REQUEST_LOG)
        log_paths: list[str] = []
        start, wave_size = 0, self.first_wave_pages
        while not runs.isEmpty():
            end = (
                start + wave_size
                if self.max_pages is None
                else min(start + wave_size, self.max_pages)
            )
            if end <= start:
                raise ExtractError(
                    f"a run is not over after max_pages = {self.max_pages} pages"
                )
            log_paths.append(f"{folder}/from_page_{start}")
            self._fetch_wave(runs, start, end, policy).write.parquet(log_paths[-1])
            pages = resolve_pages(runs, reader.parquet(log_paths[-1]), policy)
            full_page_counts = (
                pages.where(col("n_records") >= col("page_size"))
                .groupBy("run_id")
                .count()
            )
            active_runs = full_page_counts.where(col("count") == end - start)
            runs = materialize(runs.join(active_runs, "run_id", "semi"))
            start = end
            wave_size = min(2 * wave_size, self.max_wave_pages)
        return (
            reader.parquet(*log_paths)
            if log_paths
            else empty_dataframe(spark, schemas.REQUEST_LOG)
        )

    def _fetch_wave(
        self, runs: DataFrame, start: int, end: int, policy: RetryPolicy
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schemas.REQUEST_LOG))
        connect = self.connect
        interval = self.connections / self.requests_per_second

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            client = PageClient(connect(), policy, interval)
            for batch in batches:
                for page in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        list(client.fetch(page)), arrow_schema
                    )

        page_numbers = explode(sequence(lit(start).cast("bigint"), lit(end - 1)))
        page_requests = runs.withColumn("page", page_numbers).select(
            "run_id",
            "page_size",
            "primary_url",
            "fallback_url",
            (col("page") * col("page_size")).alias("page_offset"),
        )
        partitioned = page_requests.repartition(self.connections).sortWithinPartitions(
            "run_id", "page_offset"
        )
        return partitioned.mapInArrow(fetch_partition, schemas.REQUEST_LOG)


class PageClient:
    """A rate-limited, per-task client that starts requests at least ``interval_seconds`` apart."""

    def __init__(
        self, transport: Transport, policy: RetryPolicy, interval_seconds: float
    ) -> None:
        self._transport = transport
        self._policy = policy
        self._interval_seconds = interval_seconds
        self._free_at = time.monotonic()
        self._ended_run: int | None = None

    def fetch(self, page: dict) -> Iterator[dict]:
        """Try each endpoint until one serves the page, yielding a log row per request.

        Pages must be sorted by run and offset. A run's pages after a partial or failed one are
        skipped, so an outage or the end of the catalogue costs each task one page, not a full wave.
        """
        if page["run_id"] == self._ended_run:
            return
        n_records = None
        for endpoint in ENDPOINTS:
            if n_records is None and page[f"{endpoint}_url"]:
                response = yield from self._ask(page, endpoint)
                n_records = _max_record_count(response)
        if n_records is None or n_records < page["page_size"]:
            self._ended_run = page["run_id"]

    def _ask(self, page: dict, endpoint: str) -> Generator[dict, None, ApiResponse]:
        response = ApiResponse()
        for attempt in range(1, self._policy.attempts + 1):
            self._wait(
                response.retry_after_seconds or self._policy.pause_before(attempt)
            )
            response, log_row = self._request(page, endpoint, attempt)
            yield log_row
            if response.status not in (None, *TRANSIENT_STATUSES):
                break
        return response

    def _wait(self, delay_seconds: float) -> None:
        time.sleep(max(delay_seconds, self._free_at - time.monotonic(), 0))
        self._free_at = time.monotonic() + self._interval_seconds

    def _request(
        self, page: dict, endpoint: str, attempt: int
    ) -> tuple[ApiResponse, dict]:
        params = {"limit": page["page_size"], "offset": page["page_offset"]}
        requested_at = dt.datetime.now(dt.timezone.utc)
        started = time.monotonic()
        response = self._transport(
            page[f"{endpoint}_url"], params, self._policy.timeout_seconds
        )
        return response, {
            "run_id": page["run_id"],
            "endpoint": endpoint,
            "page_offset": page["page_offset"],
            "attempt": attempt,
            "requested_at": requested_at.replace(tzinfo=None),
            "elapsed_ms": round(1000 * (time.monotonic() - started)),
            "http_status": response.status,
            "body": response.body,
        }


def _max_record_count(response: ApiResponse) -> int | None:
    """Return an upper bound on the record count, or ``None`` for a failed or invalid response."""
    if response.status is None or response.status >= 400 or response.body is None:
        return None
    try:
        # NaN and Infinity are not valid JSON; parsing them with int() raises ValueError.
        body = json.loads(response.body, parse_constant=int)
    except (ValueError, RecursionError):
        return None
    payload = body.get("data") if isinstance(body, dict) else body
    return len(payload) if isinstance(payload, list) else 1
