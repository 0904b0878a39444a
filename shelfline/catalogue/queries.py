"""Named queries that build the derived catalogue tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.catalogue import tags, titles
from shelfline.operators.versions import current_tag_sets
from shelfline.sources.datasets import read_archive, read_snapshot
from shelfline.workspace import new_folder, save


def current_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each title, with its first-seen and last-seen dates."""
    return titles.build_title_dimension(read_snapshot(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles added, removed or changed between consecutive loads."""
    return titles.build_change_feed(read_snapshot(spark, data_dir))


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history: each title version with its validity range."""
    history = titles.build_version_history(read_snapshot(spark, data_dir))
    return save(history, new_folder(spark, "title_history"))


def tag_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the title-to-tag bridge table and the tag dimension, and return their join."""
    return tags.write_tag_tables(
        read_archive(spark, data_dir), new_folder(spark, "tags")
    )


def top_tags_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common tags per load date and status."""
    return tags.top_tags(read_snapshot(spark, data_dir))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts and lift for tag pairs in the current catalogue."""
    return tags.compute_tag_lift(current_tag_sets(read_snapshot(spark, data_dir)))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag sets shared by at least five titles and at least 1% of tagged titles."""
    return tags.find_frequent_itemsets(current_tag_sets(read_snapshot(spark, data_dir)))
