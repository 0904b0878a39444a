"""Duplicate detection and similarity queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.matching import duplicates
from shelfline.matching.across_sources import match_entries
from shelfline.matching.similar_tags import nearest_titles
from shelfline.matching.works import consolidate
from shelfline.operators.versions import current_tag_sets
from shelfline.sources.datasets import read_archive, read_snapshot
from shelfline.workspace import new_folder


def duplicate_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that share a title, ignoring differences in case, whitespace and Unicode form."""
    return duplicates.find_duplicate_titles(read_snapshot(spark, data_dir))


def near_duplicate_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title pairs with an edit distance of one or two."""
    return duplicates.find_near_duplicate_titles(read_snapshot(spark, data_dir))


def link_id_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ids that co-occur in a record to a single canonical id."""
    return duplicates.resolve_canonical_ids(read_archive(spark, data_dir))


def link_works_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids from both sources into works by shared title and year."""
    return duplicates.cluster_works(read_archive(spark, data_dir))


def consolidate_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per work, with the latest non-empty value of each field."""
    return consolidate(read_archive(spark, data_dir), new_folder(spark, "works"))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five titles with similar tags for each title in the current catalogue."""
    return nearest_titles(current_tag_sets(read_snapshot(spark, data_dir)))


def match_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best match in the nested source for each entry in the flat source."""
    return match_entries(read_archive(spark, data_dir))
