"""Dashboard report queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.reports import activity, rollups, statuses
from shelfline.sources.datasets import read_snapshot
from shelfline.sources.dated_table import DatedTable
from shelfline.workspace import new_folder


def carried_forward_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per day and status, forward-filling across missing and partial loads."""
    return statuses.forward_filled_counts(read_snapshot(spark, data_dir))


def status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per status over time, with share, change and a 7-day moving average."""
    return statuses.trend(read_snapshot(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions per week."""
    return statuses.transitions(read_snapshot(spark, data_dir))


def status_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the status distribution for the next 30 days from observed daily transitions."""
    return statuses.outlook(read_snapshot(spark, data_dir))


def forecast_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast title counts per status for the next seven days using linear regression."""
    return statuses.forecast(read_snapshot(spark, data_dir))


def chapter_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the chapter release rate of each title."""
    return activity.chapter_pace(read_snapshot(spark, data_dir))


def dormant_ongoing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ongoing titles with no source update for at least 180 days."""
    return activity.dormant_titles(read_snapshot(spark, data_dir))


def approx_update_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate record age percentiles per load date and status."""
    return activity.update_age(read_snapshot(spark, data_dir))


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the decade and status drill-down, with subtotals, distinct titles and median year."""
    return rollups.drill_down(read_snapshot(spark, data_dir))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct titles from stored daily sketches."""
    sketches = DatedTable(
        spark, new_folder(spark, "title_sketches"), rollups.TITLE_SKETCHES_SCHEMA
    )
    sketches.overwrite(rollups.title_sketches(read_snapshot(spark, data_dir)))
    return rollups.distinct_titles(sketches.read())
