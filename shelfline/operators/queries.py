"""Queries over a data directory that expose each pipeline step, from raw lines to marts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from shelfline.functions import fields
from shelfline.functions.coercion import coerce_timestamp, coerce_year
from shelfline.operators import marts
from shelfline.operators.merge import get_latest_records
from shelfline.operators.records import RECORD, count_lines, normalize, parse_records
from shelfline.schemas import LINE_KEY
from shelfline.sources.datasets import read_archive, read_snapshot


def resolve_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's id and the JSON field it was read from."""
    return _select_record_columns(
        spark,
        data_dir,
        manga_id=fields.manga_id(RECORD),
        id_source=fields.id_source(RECORD),
    )


def resolve_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's display title."""
    return _select_record_columns(spark, data_dir, title=fields.title(RECORD))


def resolve_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's publication status."""
    return _select_record_columns(spark, data_dir, status=fields.status(RECORD))


def resolve_last_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's latest chapter as a string."""
    return _select_record_columns(
        spark, data_dir, last_chapter=fields.last_chapter(RECORD)
    )


def resolve_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's publication year."""
    raw_years = _select_record_columns(spark, data_dir, year=fields.year_text(RECORD))
    return raw_years.withColumn("year", coerce_year(col("year")))


def flatten_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's tag names as a single string, along with the tag count."""
    return _select_record_columns(
        spark, data_dir, names=fields.tag_names(RECORD)
    ).select(
        *LINE_KEY,
        fields.join_tag_names(col("names")).alias("tags"),
        size("names").alias("n_tags"),
    )


def resolve_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's update time as both the raw string and a UTC timestamp."""
    raw_times = _select_record_columns(
        spark, data_dir, updated_text=fields.updated_text(RECORD)
    )
    return raw_times.withColumn("updated_at", coerce_timestamp(col("updated_text")))


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record to a typed snapshot row with its load date."""
    return normalize(read_archive(spark, data_dir))


def batch_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each date's raw lines by parse outcome and flag dates that have records to load."""
    return count_lines(read_archive(spark, data_dir))


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's staging batch, deduplicated to one row per manga id and load date."""
    return get_latest_records(normalize(read_archive(spark, data_dir)))


def mart_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily counts mart from the snapshot without materializing it."""
    return marts.daily_counts(marts.summarize(read_snapshot(spark, data_dir)))


def mart_avg_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average year mart from the snapshot without materializing it."""
    return marts.avg_year(marts.summarize(read_snapshot(spark, data_dir)))


def _select_record_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        parse_records(read_archive(spark, data_dir))
        .withColumns(columns)
        .select(*LINE_KEY, *columns)
    )
