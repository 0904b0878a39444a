"""Catalogue tag tables: bridge table, rankings, co-occurrence and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    col,
    count,
    count_distinct,
    desc,
    explode,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from shelfline.functions import fields
from shelfline.functions.text import TAG_SEPARATOR, parse_tag_set
from shelfline.operators.records import RECORD, parse_records_with_id
from shelfline.operators.skew import join_skewed
from shelfline.schemas import LINE_KEY
from shelfline.workspace import materialize, empty_dataframe, save


def write_tag_tables(lines: DataFrame, location: str) -> DataFrame:
    """Write ``dim_tag`` and ``bridge_title_tag`` to a new ``location`` and return their join.

    Tags are read from each title's latest raw record, where names containing commas are intact.
    Surrogate keys are regenerated on every build, so only join tables from the same build.
    """
    latest_names = max_by(fields.tag_names(RECORD), struct("load_date", *LINE_KEY))
    title_tags = materialize(
        parse_records_with_id(lines)
        .groupBy("manga_id")
        .agg(latest_names.alias("names"))
        .withColumn("tag_name", explode(array_distinct("names")))
        .withColumn("position", array_position("names", col("tag_name")).cast("int"))
        .drop("names")
    )
    tag_counts = title_tags.groupBy("tag_name").agg(count("*").alias("n_titles"))
    keyed_tags = tag_counts.withColumn("tag_key", monotonically_increasing_id())
    dim_tag = save(keyed_tags, f"{location}/dim_tag")
    links = join_skewed(title_tags, dim_tag, ["tag_name"])
    bridge = save(
        links.select("manga_id", "tag_key", "position"), f"{location}/bridge_title_tag"
    )
    joined = join_skewed(bridge, dim_tag, ["tag_key"])
    return joined.select("manga_id", "tag_name", "tag_key", "position", "n_titles")


def top_tags(snapshot: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top tags by title count per load date and status, breaking ties by name."""
    exploded = snapshot.withColumn("tag", explode(parse_tag_set(col("tags"))))
    tag_counts = exploded.groupBy("load_date", "status", "tag").agg(
        count_distinct("manga_id").alias("n_titles")
    )
    rank_window = Window.partitionBy("load_date", "status").orderBy(
        desc("n_titles"), "tag"
    )
    ranked = tag_counts.withColumn("tag_rank", row_number().over(rank_window))
    return ranked.filter(col("tag_rank") <= top_n).select(
        "load_date", "status", "tag_rank", "tag", "n_titles"
    )


def compute_tag_cooccurrence(tag_sets: DataFrame) -> DataFrame:
    """For each co-occurring tag pair, count the titles with both tags and with each tag.

    ``tag_a`` precedes ``tag_b`` in the tag array. Pairs are generated within each title's row and
    partially aggregated before the shuffle.
    """
    later_tags = F.slice("tags", col("index") + 2, size("tags"))
    pairs = (
        tag_sets.select("tags", posexplode("tags").alias("index", "tag_a"))
        .select("tag_a", explode(later_tags).alias("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(count("*").alias("n_both"))
    )
    tag_counts = tag_sets.select(explode("tags").alias("tag")).groupBy("tag").count()
    for side in "ab":
        pairs = join_skewed(
            pairs, tag_counts.toDF(f"tag_{side}", f"n_{side}"), [f"tag_{side}"]
        )
    return pairs.select("tag_a", "tag_b", "n_both", "n_a", "n_b")


def compute_tag_lift(tag_sets: DataFrame) -> DataFrame:
    """Return tag co-occurrence counts with ``lift``, the ratio of observed to expected count."""
    tag_sets = materialize(tag_sets.select("tags"))
    count_product = col("n_a").cast("double") * col("n_b")
    lift = col("n_both") * float(tag_sets.count()) / count_product
    return compute_tag_cooccurrence(tag_sets).withColumn("lift", lift)


def find_frequent_itemsets(
    tag_sets: DataFrame, min_titles: int = 5, min_support: float = 0.01
) -> DataFrame:
    """Find tag sets of any size that meet both ``min_titles`` and ``min_support``."""
    tag_sets = materialize(tag_sets.select("tags"))
    n_tagged = tag_sets.count()
    min_count = max(min_titles, math.ceil(Fraction(str(min_support)) * n_tagged))
    if min_count > n_tagged:
        itemsets = empty_dataframe(
            tag_sets.sparkSession, "items array<string>, freq bigint"
        )
    else:
        # Subtract 0.5 so floating-point rounding cannot change the effective count threshold.
        fp_growth = FPGrowth(itemsCol="tags", minSupport=(min_count - 0.5) / n_tagged)
        itemsets = fp_growth.fit(tag_sets).freqItemsets
    return itemsets.select(
        array_join(sort_array("items"), TAG_SEPARATOR).alias("tag_set"),
        size("items").alias("n_tags"),
        col("freq").alias("n_titles"),
        (col("freq") / n_tagged).alias("support"),
    )
