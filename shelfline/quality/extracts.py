"""Extract audits: endpoint health, pagination overlap and retry timing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    expr,
    floor,
    isnotnull,
    lead,
    lit,
    when,
    zeroifnull,
)

from shelfline.functions import fields
from shelfline.functions.clock import seconds_between
from shelfline.functions.json_values import JsonDocument
from shelfline.operators import quantiles
from shelfline.schemas import REQUEST_KEY
from shelfline.sources import paging
from shelfline.sources.http_rules import retry_after_seconds


def endpoint_statistics(log: DataFrame) -> DataFrame:
    """Return request, outcome and retry counts and exact p50/p95 latency per endpoint and day."""
    status = col("http_status")
    counts = {
        "n_requests": F.count("*"),
        "n_ok": count_if(status < 400),
        "n_throttled": count_if(status == 429),
        "n_no_answer": count_if(status.isNull()),
        "n_retries": count_if(col("attempt") > 1),
    }
    group_by = ["request_date", "endpoint"]
    histogram = (
        log.select(*REQUEST_KEY, "requested_at", "elapsed_ms", "http_status")
        .distinct()
        .withColumn("request_date", col("requested_at").cast("date"))
        .groupBy(*group_by, "elapsed_ms")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    cumulative = quantiles.with_cumulative_counts(
        histogram, group_by, "elapsed_ms", "n_requests"
    )
    return cumulative.groupBy(group_by).agg(
        *(F.sum(name).alias(name) for name in counts),
        quantiles.nearest_rank("elapsed_ms", 50).alias("p50_ms"),
        quantiles.nearest_rank("elapsed_ms", 95).alias("p95_ms"),
    )


def page_overlap(scanned_records: DataFrame) -> DataFrame:
    """Count pages by source and ids found on multiple pages, for each run of a paginated scan.

    Overlapping ids mean the catalogue changed during the run, so other ids may have been skipped.
    """
    record = JsonDocument("record")
    is_page_start = col("position") == 1
    counts = {
        "n_records": F.count("*"),
        "n_pages": count_if(is_page_start),
        "n_fallback_pages": count_if(is_page_start & (col("endpoint") == "fallback")),
    }
    counts_by_id = (
        record.parse(scanned_records)
        .groupBy("run_id", fields.declared_id(record).alias("manga_id"))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            (F.min("page_offset") < F.max("page_offset")).alias("overlaps"),
        )
    )
    return counts_by_id.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.count("manga_id").alias("n_ids"),
        count_if(col("overlaps") & isnotnull("manga_id")).alias("n_overlapping_ids"),
    )


def retry_waits(
    log: DataFrame, policy: paging.RetryPolicy = paging.DEFAULT_POLICY
) -> DataFrame:
    """Compare the required and actual retry delay for each retryable attempt.

    ``log`` must include each response's ``retry_after`` header. If that specifies no delay, the
    policy's backoff applies. ``waited_ms`` and ``too_early`` are null when no retry was logged.
    """
    attempt = col("attempt")
    status = col("http_status")
    page_window = Window.partitionBy("run_id", "endpoint", "page_offset").orderBy(
        "attempt"
    )
    is_retried = lead(attempt).over(page_window) == attempt + 1
    retried_at = when(is_retried, lead("requested_at").over(page_window))
    retryable = (
        log.filter(attempt.between(1, policy.attempts))
        .dropDuplicates(list(REQUEST_KEY))
        .withColumn("retried_at", retried_at)
        .withColumn("goes_on", bool_and(paging.is_transient(status)).over(page_window))
        .filter(col("goes_on") & (attempt < policy.attempts))
    )
    ended_at = col("requested_at") + zeroifnull("elapsed_ms") * expr(
        "INTERVAL 1 MILLISECOND"
    )
    retry_after = retry_after_seconds(col("retry_after"), ended_at)
    backoffs_ms = [
        int(1000 * policy.pause_before(i + 1)) for i in range(policy.attempts)
    ]
    required_ms = when(retry_after > 0, floor(1000 * retry_after)).otherwise(
        lit(backoffs_ms)[attempt]
    )
    waited_ms = floor(1000 * seconds_between(ended_at, col("retried_at")))
    return retryable.select(
        *REQUEST_KEY,
        "retry_after",
        when(retry_after > 0, "retry_after").otherwise("backoff").alias("reason"),
        required_ms.cast("bigint").alias("due_ms"),
        waited_ms.cast("bigint").alias("waited_ms"),
    ).withColumn("too_early", col("waited_ms") < col("due_ms"))
