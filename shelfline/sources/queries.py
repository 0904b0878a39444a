"""Queries over a data folder's request log, landing bucket and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.dates import span
from shelfline.sources import paging
from shelfline.sources.csv_export import csv_table
from shelfline.sources.datasets import (
    read_latest_snapshot,
    read_request_log,
    read_runs,
    read_snapshot,
    read_table,
    restore_raw_zone,
    restore_warehouse,
)
from shelfline.sources.envelope import explode_records
from shelfline.workspace import new_folder


def rest_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every finished run. See ``failed_runs`` for the other runs."""
    return paging.scan_records(
        read_runs(spark, data_dir), read_request_log(spark, data_dir)
    )


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded runs that did not finish, with their last offset and error."""
    runs = read_runs(spark, data_dir)
    pages = paging.resolve_pages(runs, read_request_log(spark, data_dir))
    failed = paging.resolve_run_outcomes(runs, pages).filter(col("error").isNotNull())
    return failed.select("run_id", "load_date", "outcome", "last_offset", "error")


def rest_retry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final attempt and outcome of each page request under the retry policy."""
    return paging.resolve_final_attempts(read_request_log(spark, data_dir))


def rest_failover_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving endpoint and record count for each page."""
    pages = paging.resolve_pages(
        read_runs(spark, data_dir), read_request_log(spark, data_dir)
    )
    served_by = col("endpoint").alias("served_by")
    return pages.select("run_id", "page_offset", "outcome", served_by, "n_records")


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record of every successful response, regardless of envelope format."""
    bodies = paging.successful_responses(read_request_log(spark, data_dir))
    return explode_records(
        paging.BODY.parse(bodies).filter(paging.BODY.is_valid()), paging.BODY
    )


def list_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object in the raw zone with its load date and size."""
    objects = restore_raw_zone(spark, data_dir).list_objects()
    return objects.select("object_key", "load_date", "size_bytes", "is_data")


def scan_raw_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of every date's JSON Lines files, with their source file and line number."""
    zone = restore_raw_zone(spark, data_dir)
    return zone.read_numbered_lines(zone.dates())


def raw_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether raw data has landed for each date up to the day after the latest one."""
    zone = restore_raw_zone(spark, data_dir)
    return zone.readiness(span(zone.dates(), days_after=1))


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create tables over stored data and return the SQL-visible row counts per table and date."""
    warehouse = restore_warehouse(spark, data_dir)
    warehouse.mart("daily_counts").overwrite(
        read_table(spark, data_dir, "stale_daily_counts")
    )
    return warehouse.inventory()


def snapshot_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest day's snapshot from the stored table without scanning other dates."""
    return read_latest_snapshot(spark, data_dir)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot as CSV partitioned by load date, and read it back."""
    export = csv_table(spark, new_folder(spark, "export"))
    export.overwrite(read_snapshot(spark, data_dir))
    return export.read()
