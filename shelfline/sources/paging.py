"""Apply the pagination protocol (retries, failover and termination) to a request log.

A run requests offsets 0, ``page_size``, twice ``page_size`` and so on until it gets a partial
page. Although the protocol is sequential, every rule is an aggregation over the log, so all pages
of all runs are resolved in parallel, and one long run distributes as well as many short ones.
Resolution needs only each body's record count; the bodies themselves are shuffled once, at the
end, keyed by request rather than by run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from shelfline.functions.json_values import JsonDocument
from shelfline.operators.skew import join_skewed
from shelfline.schemas import REQUEST_KEY
from shelfline.sources.envelope import record_count, explode_records
from shelfline.workspace import materialize

# HTTP statuses that trigger a retry.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)
# Status returned by the fallback for an offset past its last record.
PAST_THE_END_STATUS = 400
# A run's endpoints, in failover order.
ENDPOINTS = ("primary", "fallback")

BODY = JsonDocument("body")


class ExtractError(RuntimeError):
    """A run did not reach the end of the catalogue."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry, backoff and timeout settings for requesting one page from one endpoint."""

    retries: int = 2
    backoff_factor: float = 0.8
    timeout_seconds: float = 30.0

    def __post_init__(self) -> None:
        if self.retries < 0 or self.backoff_factor < 0 or self.timeout_seconds <= 0:
            raise ValueError(f"{self} needs a positive timeout and no negative values")

    @property
    def attempts(self) -> int:
        """The maximum number of attempts, including the initial request."""
        return self.retries + 1

    def pause_before(self, attempt: int) -> float:
        """Return the backoff in seconds. The first retry is immediate; later delays double."""
        return self.backoff_factor * 2 ** (attempt - 2) if attempt > 2 else 0.0


DEFAULT_POLICY = RetryPolicy()


def resolve_final_attempts(
    log: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the final attempt and its outcome for each run, endpoint and offset."""
    terminal_attempt = _stopping_attempt(policy)
    final_attempts = log.groupBy("run_id", "endpoint", "page_offset").agg(
        coalesce(F.min(terminal_attempt), lit(policy.attempts)).alias("attempts_used"),
        min_by("http_status", terminal_attempt).alias("final_status"),
    )
    status = col("final_status")
    outcome = when(is_transient(status), "exhausted").when(status < 400, "answered")
    return final_attempts.withColumn("outcome", outcome.otherwise("refused"))


def resolve_pages(
    runs: DataFrame, log: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Resolve the serving endpoint for each run and logged offset. Failover applies per page.

    ``outcome`` is ``page``, ``end`` or ``failed``. The first two include the responding
    ``endpoint``, ``attempt`` and ``n_records``; failures include the last endpoint's ``error``.
    """

    def build_result(outcome: str, endpoint: str) -> Column:
        return struct(
            lit(outcome).alias("outcome"),
            lit(endpoint).alias("endpoint"),
            col(f"{endpoint}_attempt").alias("attempt"),
            zeroifnull(f"{endpoint}_records").alias("n_records"),
        )

    def has_valid_page(endpoint: str) -> Column:
        return _is_configured(endpoint) & isnotnull(f"{endpoint}_records")

    is_past_end = _is_configured("fallback") & (
        col("fallback_status") == PAST_THE_END_STATUS
    )
    result = (
        when(has_valid_page("primary"), build_result("page", "primary"))
        .when(has_valid_page("fallback"), build_result("page", "fallback"))
        .when(is_past_end, build_result("end", "fallback"))
    )
    last_error = when(_is_configured("fallback"), _error_message("fallback")).otherwise(
        _error_message("primary")
    )
    responses = join_skewed(_final_responses(log, policy), runs, ["run_id"])
    return responses.withColumn("answer", result).select(
        "run_id",
        "page_size",
        "page_offset",
        coalesce("answer.outcome", lit("failed")).alias("outcome"),
        "answer.endpoint",
        "answer.attempt",
        "answer.n_records",
        when(isnull("answer"), last_error).alias("error"),
    )


def resolve_run_outcomes(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each run's last requested offset (``last_offset``), ``outcome`` and ``error``.

    ``outcome`` is ``finished``, ``failed`` or ``unconfigured``.
    """
    is_unconfigured = ~_is_configured("primary") & ~_is_configured("fallback")
    error = (
        when(is_unconfigured, "no endpoint is configured")
        .when(col("page").isNull(), "no request is recorded")
        .otherwise(col("page.error"))
    )
    outcome = when(is_unconfigured, "unconfigured").when(error.isNull(), "finished")
    outcome_cols = {"outcome": outcome.otherwise("failed"), "error": error}
    return (
        runs.join(_last_requested_pages(runs, pages), "run_id")
        .withColumns(outcome_cols)
        .drop("page")
    )


def successful_responses(log: DataFrame) -> DataFrame:
    """Return the key and ``body`` of each request with a status below 400, deduplicated by key."""
    successful = log.filter(col("http_status") < 400)
    return successful.select(*REQUEST_KEY, "body").dropDuplicates(list(REQUEST_KEY))


def finished_run_pages(
    run_outcomes: DataFrame, pages: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the pages requested by finished runs, with their run's columns and parsed ``BODY``.

    The body is null where the fallback's status ended the run. ``pages`` should be materialized.
    """
    finished_runs = run_outcomes.filter(col("outcome") == "finished")
    joined = join_skewed(
        pages, finished_runs.drop("page_size", "outcome", "error"), ["run_id"]
    )
    requested = joined.filter(
        _is_page_boundary() & (col("page_offset") <= col("last_offset"))
    )
    matched_log = log.join(pages, list(REQUEST_KEY), "semi")
    return BODY.parse(
        requested.join(successful_responses(matched_log), list(REQUEST_KEY), "left")
    )


def scan_records(
    runs: DataFrame, log: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per record for every finished run. Failed runs produce no rows."""
    pages = materialize(resolve_pages(runs, log, policy))
    records = explode_records(
        finished_run_pages(resolve_run_outcomes(runs, pages), pages, log), BODY
    )
    return records.select(
        "run_id", "page_offset", "position", "endpoint", "record_id", "record"
    )


def is_transient(status: Column) -> Column:
    """Return whether a status is retryable. A null status (no response) counts as retryable."""
    return status.isNull() | status.isin(*TRANSIENT_STATUSES)


def _is_configured(endpoint: str) -> Column:
    return coalesce(col(f"{endpoint}_url"), lit("")) != ""


def _is_page_boundary() -> Column:
    return (col("page_offset") >= 0) & (col("page_offset") % col("page_size") == 0)


def _stopping_attempt(policy: RetryPolicy) -> Column:
    """Return the attempt number if the policy would not retry after it, otherwise null."""
    attempt = col("attempt")
    is_terminal = ~is_transient(col("http_status")) | (attempt == policy.attempts)
    return when(attempt.between(1, policy.attempts) & is_terminal, attempt)


def _final_responses(log: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Return each endpoint's final attempt, status and record count (if valid) per run and offset."""
    is_valid = (col("http_status") < 400) & BODY.is_valid()
    parsed_log = BODY.parse(log).withColumns(
        {
            "n_records": when(is_valid, record_count(BODY)),
            "stops_at": _stopping_attempt(policy),
        }
    )
    agg_exprs = []
    for endpoint in ENDPOINTS:
        terminal_attempt = when(col("endpoint") == endpoint, col("stops_at"))
        agg_exprs += [
            F.min(terminal_attempt).alias(f"{endpoint}_attempt"),
            min_by("http_status", terminal_attempt).alias(f"{endpoint}_status"),
            min_by("n_records", terminal_attempt).alias(f"{endpoint}_records"),
        ]
    return parsed_log.groupBy("run_id", "page_offset").agg(*agg_exprs)


def _last_requested_pages(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each run's ``last_offset`` and the ``page`` at that offset (null if not logged).

    A run requests offset 0 and the offset after every full page, and stops at the lowest
    of these that does not return a full page.
    """
    offset = col("page_offset")
    size = col("page_size")
    is_full = coalesce(col("n_records") >= size, lit(False))
    page = struct(is_full.alias("is_full"), "error")
    candidate_offsets = when(is_full, array(offset, offset + size)).otherwise(
        array(offset)
    )
    candidates = (
        pages.filter(_is_page_boundary())
        .select(
            "run_id",
            offset,
            page.alias("page"),
            explode(candidate_offsets).alias("step"),
        )
        .select(
            "run_id", "step", when(col("step") == offset, col("page")).alias("page")
        )
        .unionByName(
            runs.select("run_id", lit(0).alias("step")), allowMissingColumns=True
        )
    )
    return (
        candidates.groupBy("run_id", "step")
        .agg(F.max("page").alias("page"))
        .filter(~col("page.is_full").eqNullSafe(True))
        .groupBy("run_id")
        .agg(F.min("step").alias("last_offset"), min_by("page", "step").alias("page"))
    )


def _error_message(endpoint: str) -> Column:
    status = col(f"{endpoint}_status")
    return (
        when(status.isNull(), f"{endpoint}: no answer")
        .when(status < 400, f"{endpoint}: the body is not JSON")
        .otherwise(format_string(f"{endpoint}: HTTP %d", status))
    )
