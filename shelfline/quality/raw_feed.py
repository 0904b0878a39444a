"""Data quality checks that profile the raw feed and detect problems a load would encounter."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    grouping,
    inline,
    lit,
    map_filter,
    map_keys,
    posexplode_outer,
    spark_partition_id,
    stack,
    struct,
    when,
    zeroifnull,
)

from shelfline.functions import fields
from shelfline.functions.coercion import coerce_timestamp, coerce_year
from shelfline.functions.json_values import json_type
from shelfline.functions.text import join_matching_names
from shelfline.operators.records import RECORD, parse_records_with_id, parse_records
from shelfline.operators.skew import join_skewed
from shelfline.schemas import LINE_KEY, SNAPSHOT_KEY, SNAPSHOT_VALUES
from shelfline.workspace import materialize


def schema_drift(lines: DataFrame) -> DataFrame:
    """Count records per load date, JSON field and type, flagging new field/type combinations."""
    top_level, attributes = (
        RECORD.get(path, "map<string,variant>") for path in ("", "attributes")
    )
    levels = stack(lit(2), lit("top"), top_level, lit("attributes"), attributes)
    # Every record, even an empty one, explodes to exactly one first top-level row. Counting those
    # rows gives the number of records per date.
    is_first_row = (col("level") == "top") & (zeroifnull("index") == 0)
    field_counts = materialize(
        parse_records(lines)
        .select("load_date", levels.alias("level", "members"))
        .select("*", posexplode_outer("members").alias("index", "member", "value"))
        .groupBy(
            "load_date", "level", "member", json_type(col("value")).alias("json_type")
        )
        .agg(count("*").alias("n_records"), count_if(is_first_row).alias("n_opened"))
    )
    totals = field_counts.groupBy("load_date").agg(F.sum("n_opened").alias("total"))
    first_date = F.min("load_date").over(
        Window.partitionBy("level", "member", "json_type")
    )
    return (
        join_skewed(
            field_counts.filter(col("member").isNotNull()), totals, ["load_date"]
        )
        .withColumn("share", col("n_records") / col("total"))
        .withColumn("is_new", col("load_date") == first_date)
        .select(
            "load_date", "level", "member", "json_type", "n_records", "share", "is_new"
        )
    )


def language_coverage(lines: DataFrame) -> DataFrame:
    """Count titles per load date and language, and how many are named only in that language."""

    def extract_languages(translations: Column) -> Column:
        non_empty = map_filter(translations, lambda _, text: text != "")
        return coalesce(map_keys(non_empty), array())

    languages = concat(
        *map(extract_languages, fields.extract_title_translations(RECORD))
    )
    title_languages = parse_records_with_id(lines).select(
        *SNAPSHOT_KEY, explode(languages).alias("language")
    )
    is_only_language = count("*").over(Window.partitionBy(*SNAPSHOT_KEY)) == 1
    return (
        title_languages.distinct()
        .withColumn("is_only", is_only_language)
        .groupBy("load_date", "language")
        .agg(count("*").alias("n_titles"), count_if("is_only").alias("n_only"))
    )


def coercion_losses(lines: DataFrame) -> DataFrame:
    """Count received values and type coercion failures per load date and typed column."""
    raw_values = {
        "year": fields.year_text(RECORD),
        "updated_at": fields.updated_text(RECORD),
    }
    checks = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("sent"),
            when(coerce(col(name)).isNull(), col(name)).alias("lost"),
        )
        for name, coerce in (("year", coerce_year), ("updated_at", coerce_timestamp))
    ]
    checked = (
        parse_records(lines)
        .withColumns(raw_values)
        .select("load_date", inline(array(*checks)))
    )
    return checked.groupBy("load_date", "column_name").agg(
        count("sent").alias("n_sent"),
        count("lost").alias("n_lost"),
        F.max("lost").alias("lost_example"),
    )


def find_key_conflicts(normalized: DataFrame) -> DataFrame:
    """Find merge keys with conflicting records, where arrival order determines the stored row.

    One shuffle finds each key's distinct versions and source objects, and a second counts them.
    A hot key stays spread across all tasks, where partial aggregation collapses its duplicates
    before the shuffle.
    """
    version_cols = [*SNAPSHOT_KEY, *SNAPSHOT_VALUES]
    object_cols = [*SNAPSHOT_KEY, "object_key"]
    grouped = normalized.groupingSets(
        [version_cols, object_cols], *version_cols, "object_key"
    ).agg(
        count("*").alias("n_records"), (grouping("object_key") == 1).alias("is_version")
    )
    n_versions = count_if("is_version")
    # Min and max ignore nulls, so use the count to detect values that are null in only some versions.
    conflict_flags = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, n_versions - 1)
        for name in SNAPSHOT_VALUES
    }
    per_key = grouped.groupBy(*SNAPSHOT_KEY).agg(
        F.sum(when(col("is_version"), col("n_records"))).alias("n_records"),
        n_versions.alias("n_versions"),
        count("object_key").alias("n_objects"),
        join_matching_names(conflict_flags).alias("differing_columns"),
    )
    return per_key.filter(col("n_versions") > 1)


def stale_updates(normalized: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Find records older than their title's latest snapshot version as of their load date.

    Both sides of the as-of join are reduced first: the snapshot to one history array per title,
    with at most one entry per date, and the records to their distinct update times. This prevents
    a hot key on either side from causing join fan-out or task skew.
    """
    update_key = [*SNAPSHOT_KEY, "updated_at"]
    incoming = materialize(normalized.select(*LINE_KEY, *update_key))
    histories = (
        snapshot.groupBy(*SNAPSHOT_KEY)
        .agg(F.max("updated_at").alias("updated_at"))
        .groupBy("manga_id")
        .agg(collect_list(struct("load_date", "updated_at")).alias("timeline"))
    )
    as_of_history = F.filter(
        "timeline", lambda entry: entry["load_date"] <= col("load_date")
    )
    stale_keys = (
        join_skewed(incoming.select(update_key).distinct(), histories, ["manga_id"])
        .select(
            *update_key,
            array_max(as_of_history["updated_at"]).alias("known_updated_at"),
        )
        .filter(col("updated_at") < col("known_updated_at"))
    )
    return join_skewed(incoming, stale_keys, update_key).select(
        *incoming.columns, "known_updated_at"
    )


def find_frequent_ids(
    lines: DataFrame, min_share: float = 0.001, buckets: int = 256
) -> DataFrame:
    """Find ids in at least ``min_share`` of the records that have an id, with estimated counts.

    Tasks shuffle fixed-size frequent-items sketches instead of per-id counts and merge them in two
    stages. The count error is at most ``min_share / 4`` of all records, so every qualifying id is
    reported and no id below ``min_share / 2`` is.
    """
    # A sketch that tracks k ids has a maximum count error of 3.5 / k times its input size.
    max_items_tracked = round(3.5 * 4 / min_share)
    sketches = (
        parse_records_with_id(lines)
        .groupBy((spark_partition_id() % buckets).alias("bucket"))
        .agg(
            expr(f"approx_top_k_accumulate(manga_id, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("n_records"),
        )
    )
    # Group by a constant: a global aggregate would fail on an empty partition, because Spark
    # cannot combine zero sketches.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n_records").alias("n_total"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {round(2 / min_share)})")
    return (
        merged.select(inline(top_k), "n_total")
        .toDF("manga_id", "est_records", "n_total")
        .filter(col("est_records") >= 0.75 * min_share * col("n_total"))
    )
