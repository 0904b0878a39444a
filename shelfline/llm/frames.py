"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from shelfline.operators.components import component_roots
from shelfline.operators.skew import broadcast_if_small, join_skewed, ensure_parallelism
from shelfline.session import temporary_settings
from shelfline.workspace import materialize, save

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``, partitioned to use every core."""
    return ensure_parallelism(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def checkpoint_to_storage(df: DataFrame, location: str | None = None) -> DataFrame:
    """Write ``df`` to ``location`` or the shared directory, and clean up its shuffle files.

    Downstream steps read the written table, so losing an executor costs only its running tasks.
    """
    with temporary_settings(df.sparkSession, _CHECKPOINT_CONF):
        return save(df, location) if location else materialize(df)


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_bytes() -> Column:
    """Return ``text`` as binary, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def hash_uniform(seed: int, *cols: Column | str) -> Column:
    """Hash ``seed`` and ``cols`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(1 << 53)


def explode_range(count: Column) -> Column:
    """Generate one row per integer in [0, ``count``). ``count`` must be positive."""
    return explode(sequence(lit(0).cast("bigint"), count - 1))


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to ``nodes``: the minimum ``label`` in each node's connected component.

    ``nodes`` is a table with one row per ``node``; ``edges`` has the columns ``node`` and ``other``.
    """
    child_roots = component_roots(edges)
    roots = broadcast_if_small(
        checkpoint_to_storage(
            child_roots.union(child_roots.select("root", "root").distinct())
        )
    )
    min_labels = checkpoint_to_storage(
        nodes.join(roots, "node").groupBy("root").agg(F.min("label").alias("least"))
    )
    nodes_with_root = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    joined = join_skewed(
        nodes_with_root, broadcast_if_small(min_labels), ["root"], "left"
    )
    return joined.withColumn("component", coalesce("least", "label")).drop(
        "root", "least"
    )
