"""Streaming jobs that monitor running extracts through the request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    when,
)

from shelfline.functions.clock import seconds_between
from shelfline.schemas import REQUEST_KEY
from shelfline.sources.paging import ENDPOINTS
from shelfline.streaming.job import BatchTable, StreamJob, deduplicate_stream


class EndpointErrors(StreamJob):
    """Counts each endpoint's requests and failures in sliding windows."""

    window, slide = "1 hour", "15 minutes"

    @property
    def increments(self) -> BatchTable:
        """The request and failure counts that each batch added to each window."""
        return self.table(
            "increments",
            "window_start timestamp_ntz, endpoint string, n_requests bigint, n_failed bigint",
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, [*REQUEST_KEY, "requested_at", "http_status"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_failure = col("http_status").isNull() | (col("http_status") >= 400)
        counts = batch_df.groupBy(
            F.window("requested_at", self.window, self.slide), "endpoint"
        ).agg(count("*").alias("n_requests"), count_if(is_failure).alias("n_failed"))
        self.increments.put(
            counts.withColumn("window_start", col("window.start")), batch_id
        )

    def rates(self) -> DataFrame:
        """Return the failure rate per window and endpoint, including windows still open."""
        totals = (
            self.increments.read()
            .groupBy("window_start", "endpoint")
            .agg(
                F.sum("n_requests").alias("n_requests"),
                F.sum("n_failed").alias("n_failed"),
            )
        )
        return totals.withColumn("failure_rate", col("n_failed") / col("n_requests"))


class FailoverDelay(StreamJob):
    """Pairs a page's first request to the primary with its first request to the fallback.

    A single aggregation per page replaces deduplication and a stream-stream join: it collapses
    duplicates, waits for both sides, and emits the pair in the batch that completes it.
    """

    longest_delay_seconds = 600

    @property
    def delays(self) -> BatchTable:
        """One row per failover."""
        return self.table(
            "delays",
            "run_id bigint, page_offset bigint, primary_status int, fallback_status int, "
            "delay_ms bigint",
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        columns_by_suffix = {
            "at": "requested_at",
            "status": "http_status",
            "seen": "batch_time",
        }
        endpoint_aggs = [
            F.min(when(col("endpoint") == endpoint, col(column))).alias(
                f"{endpoint}_{suffix}"
            )
            for endpoint in ENDPOINTS
            for suffix, column in columns_by_suffix.items()
        ]
        just_completed = greatest("primary_seen", "fallback_seen") == col("last_seen")
        delay = seconds_between(col("primary_at"), col("fallback_at"))
        return (
            stream.filter(col("attempt") == 1)
            .withColumn("batch_time", current_timestamp())
            .groupBy("run_id", "page_offset")
            .agg(*endpoint_aggs, F.max("batch_time").alias("last_seen"))
            .filter(just_completed & delay.between(0, self.longest_delay_seconds))
            .withColumn("delay_ms", (1000 * delay).cast("bigint"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.delays.put(batch_df, batch_id)
