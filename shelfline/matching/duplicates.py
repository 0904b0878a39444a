"""Duplicate detection for works listed under multiple ids, which would otherwise inflate counts."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    length,
    lower,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import StringType

from shelfline.functions import fields
from shelfline.functions.coercion import coerce_year
from shelfline.functions.text import fold, null_if_empty
from shelfline.operators.components import connected_components
from shelfline.operators.edit_join import edit_distance_self_join
from shelfline.operators.records import RECORD, parse_records_with_id, parse_records
from shelfline.operators.skew import join_skewed
from shelfline.operators.versions import current_rows
from shelfline.workspace import materialize

# Minimum title length, in code points, for fuzzy matching. Shorter titles would match by chance.
MIN_TYPO_LENGTH = 10


@pandas_udf(StringType())
def _normalize_nfc(texts: pd.Series) -> pd.Series:
    """Apply Unicode NFC normalization, for which Spark has no built-in function."""
    return texts.str.normalize("NFC")


def title_key(title: Column) -> Column:
    """Normalize a title's Unicode form, case and whitespace into a match key, or null if empty."""
    normalized = regexp_replace(
        lower(_normalize_nfc(title)), r"\p{IsWhite_Space}+", " "
    )
    return null_if_empty(trim(normalized))


def find_duplicate_titles(snapshot: DataFrame) -> DataFrame:
    """Return the ids whose current titles share a match key, with their group id and size."""
    titles = current_rows(snapshot, "title").drop("load_date")
    keyed_titles = materialize(titles.withColumn("key", title_key(col("title"))))
    groups = keyed_titles.groupBy("key").agg(
        F.min("manga_id").alias("group_id"), count("*").alias("group_size")
    )
    return join_skewed(keyed_titles, groups.where(col("group_size") > 1), ["key"]).drop(
        "key"
    )


def find_near_duplicate_titles(
    snapshot: DataFrame, max_edits: int = 2, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return all title pairs 1 to ``max_edits`` edits apart, with each title's id count."""
    titles = materialize(
        snapshot.where(length("title") >= min_length)
        .groupBy(col("title").alias("text"))
        .agg(count_distinct("manga_id").alias("n_ids"))
    )
    pairs = edit_distance_self_join(titles, max_edits).toDF(
        "title_a", "title_b", "distance"
    )
    for side in "ab":
        pairs = join_skewed(
            pairs, titles.toDF(f"title_{side}", f"n_ids_{side}"), [f"title_{side}"]
        )
    return pairs.select("title_a", "title_b", "distance", "n_ids_a", "n_ids_b")


def link_aliases(alias_lists: DataFrame) -> DataFrame:
    """Transitively group ids that co-occur in ``aliases`` and give each group a canonical id."""
    edges = alias_lists.select(
        explode("aliases").alias("node"), array_min("aliases").alias("other")
    )
    return connected_components(edges).toDF("alias", "canonical_id", "group_size")


def resolve_canonical_ids(lines: DataFrame) -> DataFrame:
    """Map each id in the raw records to the canonical id of its alias group."""
    return link_aliases(
        parse_records(lines).select(fields.extract_aliases(RECORD).alias("aliases"))
    )


def cluster_works(lines: DataFrame) -> DataFrame:
    """Cluster ids into works when they share both a year and a title in any language.

    Ids with the same title and year are linked to the group's minimum id rather than pairwise.
    """
    year = coerce_year(fields.year_text(RECORD))
    match_keys = materialize(
        parse_records_with_id(lines)
        .where(col("manga_id") != "")
        .withColumn("year", year)
        .withColumn(
            "name",
            explode_outer(when(col("year") > 0, fields.extract_all_titles(RECORD))),
        )
        .select("manga_id", fold(col("name")).alias("name"), "year")
        .distinct()
    )
    min_ids = match_keys.groupBy("name", "year").agg(
        F.min("manga_id").alias("first_id")
    )
    edges = join_skewed(match_keys, min_ids, ["name", "year"], "left").select(
        col("manga_id").alias("node"), coalesce("first_id", "manga_id").alias("other")
    )
    return connected_components(edges).toDF("manga_id", "work_id", "n_ids")
