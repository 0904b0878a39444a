"""Fixity checks between two replicas of a web archive, using Merkle trees.

The leaves of a file's tree are its records. Each parent hashes, in order, the leaves that start in
one offset range, and each higher level hashes wider ranges, up to the file's root. Files are
bucketed by name, and the bucket hashes are combined into the replica's root. Ranges and buckets are
fixed, so corruption changes only the ancestors of the affected leaves. Each replica is read once,
in place, with large files split across tasks. The comparison starts at the two roots and descends
only into nodes that differ.
"""

import functools
import itertools
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.llm.arrays import Batches
from shelfline.llm.frames import explode_range, checkpoint_to_storage
from shelfline.llm.warc import SUFFIX, scan_archive
from shelfline.operators.skew import broadcast_if_small, join_skewed
from shelfline.paths import open_location
from shelfline.sources.objects import list_objects

RANGE_BYTES = (1 << 16, 1 << 22)
_LEAVES_SCHEMA = (
    "file string, offset bigint, length bigint, digest binary, is_record boolean,"
    " record_id string, target_uri string"
)
_WHOLE_FILE_BYTES = 1 << 62
_NUM_FILE_BUCKETS = 4_096
_LEAVES_PER_BATCH = 10_000


def build_merkle_tree(
    spark: SparkSession,
    root: str,
    range_bytes: Sequence[int] = RANGE_BYTES,
    section_bytes: int = 1 << 27,
) -> DataFrame:
    """Build a Merkle tree over all ``.warc.gz`` files under ``root``, with one row per node.

    A node has a ``level``, an ``offset``, a ``digest`` and the offset of its ``parent``. Level 0
    holds the records and unreadable byte ranges; level n hashes ranges sized by the n-th entry of
    ``range_bytes``, each a multiple of the previous one. The file, bucket and root levels follow.
    Empty files and directories without archives produce no nodes. Files are distributed across
    tasks in sections of ``section_bytes``. Save the result to audit the same replica against later.
    """
    levels = []
    nodes = checkpoint_to_storage(_build_leaves(spark, root, section_bytes))
    offset = col("offset")
    parent_keys = [
        (col("file"), offset - offset % width)
        for width in (*range_bytes, _WHOLE_FILE_BYTES)
    ]
    parent_keys += [
        (lit(""), pmod(xxhash64("file"), _NUM_FILE_BUCKETS)),
        (lit(""), lit(0)),
    ]
    for parent_file, parent_offset in parent_keys:
        levels.append(
            nodes.withColumns({"parent_file": parent_file, "parent": parent_offset})
        )
        nodes = _build_parent_level(levels[-1])
    leaves, *internal_levels = levels
    internal_nodes = functools.reduce(DataFrame.unionByName, internal_levels)
    internal_nodes = checkpoint_to_storage(
        internal_nodes.unionByName(nodes, allowMissingColumns=True)
    )
    return leaves.unionByName(internal_nodes, allowMissingColumns=True)


def diff_merkle_trees(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the extents that differ between two ``build_merkle_tree`` results.

    Both trees must be built with the same sizes. Each row has the ``file``, the ``side`` it
    describes, the ``offset`` and ``length``, the record's identifiers, and a ``finding``:
    ``corrupt`` for unreadable bytes, ``moved`` if the other side has the record at another offset,
    ``altered`` if it has different bytes under the same record id, and ``unmatched`` if it lacks
    the record. Identical replicas produce no rows, and a missing file is treated as empty.
    """
    trees = {"primary": primary, "replica": replica}
    nodes = DataFrame.unionByName(
        *(tree.withColumn("side", lit(side)) for side, tree in trees.items())
    )
    height = nodes.agg(F.max("level")).first()[0] or 0
    frontier = nodes.where(col("level") == height)
    for level in reversed(range(height)):
        mismatched_parents = _find_mismatches(frontier).toDF("parent_file", "parent")
        frontier = nodes.where(col("level") == level).join(
            mismatched_parents, mismatched_parents.columns, "semi"
        )
    return _classify_mismatches(
        checkpoint_to_storage(
            frontier.join(_find_mismatches(frontier), ["file", "offset"], "semi")
        )
    )


def _build_leaves(spark: SparkSession, root: str, section_bytes: int) -> DataFrame:
    """Hash the records and unreadable byte ranges of every archive, section by section."""
    schema = to_arrow_schema(StructType.fromDDL(_LEAVES_SCHEMA))
    filesystem, base_path = open_location(root)

    def iter_extents(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for object_key, start in zip(*batch.to_pydict().values(), strict=True):
                with filesystem.open_input_file(f"{base_path}/{object_key}") as file:
                    for extent in scan_archive(file, start, start + section_bytes):
                        yield {"file": object_key, **extent._asdict()}

    def hash_sections(batches: Batches) -> Batches:
        extents = iter_extents(batches)
        while chunk := list(itertools.islice(extents, _LEAVES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    root_prefix = spark.range(1, numPartitions=1).select(lit("").alias("object_key"))
    is_archive = col("object_key").endswith(SUFFIX) & (col("size_bytes") > 0)
    files = checkpoint_to_storage(list_objects(root_prefix, root).where(is_archive))
    total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / section_bytes)
    )
    sections = files.withColumn(
        "section", explode_range(ceil(col("size_bytes") / section_bytes))
    )
    section_starts = sections.select(
        "object_key", (col("section") * section_bytes).alias("start")
    )
    leaves = section_starts.repartition(n_partitions).mapInArrow(
        hash_sections, _LEAVES_SCHEMA
    )
    return leaves.withColumn("level", lit(0))


def _build_parent_level(nodes: DataFrame) -> DataFrame:
    """Build the parents of ``nodes`` by hashing their children's positions and digests in order."""
    children = to_json(sort_array(collect_list(struct("file", "offset", "digest"))))
    return nodes.groupBy(
        col("parent_file").alias("file"), col("parent").alias("offset")
    ).agg(
        (F.max("level") + 1).alias("level"),
        F.sum("length").alias("length"),
        unhex(sha2(children, 256)).alias("digest"),
    )


def _find_mismatches(nodes: DataFrame) -> DataFrame:
    """Return one level's (file, offset) keys that are missing on one side or differ in digest."""
    is_mismatch = (count("*") == 1) | (F.min("digest") != F.max("digest"))
    node_keys = nodes.groupBy("file", "offset").agg(is_mismatch.alias("differs"))
    return broadcast_if_small(
        checkpoint_to_storage(node_keys.where("differs").drop("differs"))
    )


def _classify_mismatches(leaves: DataFrame) -> DataFrame:
    keyed_leaves = leaves.withColumn("name", coalesce("record_id", F.hex("digest")))
    record_flags = keyed_leaves.groupBy("file", "name").agg(
        (F.min("side") == F.max("side")).alias("is_one_sided"),
        (F.min("digest") == F.max("digest")).alias("is_intact"),
    )
    finding = (
        when(~col("is_record"), "corrupt")
        .when(col("is_one_sided"), "unmatched")
        .when(col("is_intact"), "moved")
        .otherwise("altered")
    )
    return join_skewed(keyed_leaves, record_flags, ["file", "name"]).select(
        "file",
        "side",
        "offset",
        "length",
        finding.alias("finding"),
        "record_id",
        "target_uri",
    )
