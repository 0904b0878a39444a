"""Data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.records import normalize
from shelfline.quality import extracts, landings, loads, raw_feed
from shelfline.sources.datasets import (
    read_archive,
    read_request_log,
    read_runs,
    read_snapshot,
    read_table,
)
from shelfline.sources.paging import scan_records


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily success, throttling, retry and latency metrics for each API endpoint."""
    return extracts.endpoint_statistics(read_request_log(spark, data_dir))


def paging_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids duplicated across pages and pages served by the fallback endpoint, per extract."""
    scanned = scan_records(
        read_runs(spark, data_dir), read_request_log(spark, data_dir)
    )
    return extracts.page_overlap(scanned)


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each date's arrival delay and how many raw objects missed the daily load."""
    return landings.delays(read_table(spark, data_dir, "raw_lines"))


def copied_raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The objects of the landing bucket that repeat an earlier one byte for byte."""
    return landings.copies(read_table(spark, data_dir, "raw_files"))


def record_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and types received each day, flagging new ones."""
    return raw_feed.schema_drift(read_archive(spark, data_dir))


def title_language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the languages in which titles are available on each date."""
    return raw_feed.language_coverage(read_archive(spark, data_dir))


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the years and update timestamps that fail type coercion on each date."""
    return raw_feed.coercion_losses(read_archive(spark, data_dir))


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with conflicting records on the same load date."""
    return raw_feed.find_key_conflicts(normalize(read_archive(spark, data_dir)))


def stale_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records that a merge would apply even though the snapshot has a newer version."""
    incoming = normalize(read_archive(spark, data_dir))
    return raw_feed.stale_updates(incoming, read_snapshot(spark, data_dir))


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that account for at least 0.1% of raw records, with estimated counts."""
    return raw_feed.find_frequent_ids(read_archive(spark, data_dir))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values for each column in each load."""
    return loads.completeness(read_snapshot(spark, data_dir))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each date's row count, flagging missing and unusually small or large loads."""
    return loads.volume_anomalies(read_snapshot(spark, data_dir))


def outdated_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the stored count mart and the snapshot."""
    stored_counts = read_table(spark, data_dir, "stale_daily_counts")
    return loads.outdated_counts(stored_counts, read_snapshot(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a title was missing from one or more loads and then reappeared."""
    return loads.find_load_gaps(read_snapshot(spark, data_dir))
