"""Queries that replay a data folder through each streaming job and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources import datasets
from shelfline.sources.objects import write_ordered_objects
from shelfline.streaming.arrivals import LoadOnArrival
from shelfline.streaming.landed_lines import (
    NewTitles,
    RecordVersions,
    StatusChanges,
    StatusCounts,
)
from shelfline.streaming.replay import split_by_time, replay
from shelfline.streaming.request_log import EndpointErrors, FailoverDelay
from shelfline.workspace import new_folder


def load_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw files into a watched folder and return the joined count and average marts."""
    zone = datasets.new_raw_zone(spark)
    warehouse = datasets.restore_warehouse(spark, data_dir)
    marts = ["daily_counts", "avg_year"]
    files = datasets.read_table(spark, data_dir, "raw_files")
    for batch_df in split_by_time(files, "modified_at", deliveries=3):
        write_ordered_objects(batch_df, zone.root)
        LoadOnArrival(warehouse, zone, marts).watch().awaitTermination()
    counts, averages = (warehouse.mart(name).read() for name in marts)
    join_condition = [
        counts[key].eqNullSafe(averages[key]) for key in ("load_date", "status")
    ]
    return counts.join(averages, join_condition).select(counts["*"], "avg_year")


def stream_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated versions of each title."""
    job = RecordVersions(spark, new_folder(spark, "record_versions"))
    replay(job, datasets.read_archive(spark, data_dir), "landed_at")
    return job.versions.read()


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of titles by latest status."""
    job = StatusCounts(spark, new_folder(spark, "status_counts"))
    replay(job, datasets.read_archive(spark, data_dir), "landed_at")
    return job.counts.read()


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each landed record that changed a title's status."""
    job = StatusChanges(spark, new_folder(spark, "status_changes"))
    replay(job, datasets.read_archive(spark, data_dir), "landed_at")
    return job.alerts.read()


def stream_new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed IDs that have never appeared in the snapshot table."""
    job = NewTitles(
        spark, new_folder(spark, "new_titles"), datasets.read_snapshot(spark, data_dir)
    )
    replay(job, datasets.read_archive(spark, data_dir), "landed_at")
    return job.titles()


def stream_endpoint_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's failure rate over one-hour windows sliding every 15 minutes."""
    job = EndpointErrors(spark, new_folder(spark, "endpoint_errors"))
    replay(job, datasets.read_request_log(spark, data_dir).drop("body"), "requested_at")
    return job.rates()


def stream_failover_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay of each failover from the primary to the fallback endpoint."""
    job = FailoverDelay(spark, new_folder(spark, "failover_delay"))
    replay(job, datasets.read_request_log(spark, data_dir).drop("body"), "requested_at")
    return job.delays.read()
