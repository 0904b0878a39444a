"""Queries that train a model on a data directory's current catalogue and apply it to all of it."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.learning import genres, missing_fields, tag_suggestions
from shelfline.operators.versions import current_tag_sets
from shelfline.sources.datasets import read_snapshot


def predict_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's most likely publication status, for imputing missing values."""
    return missing_fields.estimate_statuses(read_snapshot(spark, data_dir))


def impute_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each title's publication year, since the average year mart skips missing years."""
    return missing_fields.estimate_years(read_snapshot(spark, data_dir))


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five additional tags for each tagged title."""
    return tag_suggestions.recommend_tags(
        current_tag_sets(read_snapshot(spark, data_dir))
    )


def cluster_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tagged title to one of eight genre clusters."""
    return genres.cluster_tag_sets(current_tag_sets(read_snapshot(spark, data_dir)))
