"""Genre clusters learned from the titles' tags."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit

from shelfline.operators.skew import join_skewed
from shelfline.workspace import materialize

# Feature hashing keeps the centroid size fixed without dropping any tags.
_NUM_FEATURES = 1 << 15


def cluster_tag_sets(
    tag_sets: DataFrame, n_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return each title's k-means cluster and its squared distance to the centroid.

    Tag sets are deduplicated before clustering and weighted by their title count.
    """
    titles = materialize(tag_sets)
    distinct_sets = materialize(titles.groupBy("tags").agg(count("*").alias("weight")))
    assignments = materialize(
        _assign_clusters(distinct_sets, n_clusters, seed).select(
            "tags", "weight", "cluster_id"
        )
    )
    return join_skewed(
        titles, _compute_centroid_distances(assignments), ["tags"]
    ).select("manga_id", F.size("tags").alias("n_tags"), "cluster_id", "distance")


def _assign_clusters(tag_sets: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    if tag_sets.isEmpty():
        return tag_sets.withColumn("cluster_id", lit(0))
    vectorizer = HashingTF(
        inputCol="tags", outputCol="features", numFeatures=_NUM_FEATURES
    )
    k_means = KMeans(
        k=n_clusters, seed=seed, weightCol="weight", predictionCol="cluster_id"
    )
    return Pipeline(stages=[vectorizer, k_means]).fit(tag_sets).transform(tag_sets)


def _compute_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Compute each tag set x's squared distance to its centroid m: |x|^2 - 2 dot(x, m) + |m|^2."""
    exploded_tags = assignments.withColumn("tag", explode("tags"))
    tag_sums = exploded_tags.groupBy("cluster_id", "tag").agg(
        F.sum("weight").cast("double").alias("sum")
    )
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.sum("weight").cast("double").alias("size")
    )
    squared_norms = tag_sums.groupBy("cluster_id").agg(
        F.sum(col("sum") ** 2).alias("square")
    )
    dot_products = (
        join_skewed(exploded_tags, tag_sums, ["cluster_id", "tag"])
        .groupBy("tags", "cluster_id")
        .agg(F.sum("sum").alias("product"))
    )
    size = col("size")
    distance = F.size("tags") - 2 * col("product") / size + col("square") / size**2
    joined = join_skewed(
        dot_products, cluster_sizes.join(squared_norms, "cluster_id"), ["cluster_id"]
    )
    return joined.select(
        "tags", "cluster_id", greatest(distance, lit(0.0)).alias("distance")
    )
