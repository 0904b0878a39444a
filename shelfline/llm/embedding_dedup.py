"""Near-duplicate embedding detection using product quantisation with exact verification.

Identical vectors are deduplicated first. Each distinct vector is stored in one inverted list and
also probes the lists that are nearly as close. Spark pairs blocks of a list's codes with blocks of
its query vectors, so a skewed list is spread over many tasks. Distance table lookups select the
candidates, and exact cosine similarity verifies them. Each task emits node degrees and a spanning
forest, never the full set of pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    first,
    lit,
    lpad,
    pmod,
    posexplode,
    size,
    unhex,
    xxhash64,
)

from shelfline.llm.arrays import Batches, longest, iter_slices, to_list_array, to_matrix
from shelfline.llm.frames import (
    explode_range,
    label_components,
    checkpoint_to_storage,
    hash_uniform,
)
from shelfline.llm.quantizer import SUBSPACE_WIDTH, Quantizer, l2_normalize
from shelfline.llm.vectors import cogroup_by_cell, is_finite
from shelfline.operators.components import merge_labels
from shelfline.operators.skew import broadcast_if_small, join_skewed
from shelfline.workspace import empty_dataframe

_EDGES_SCHEMA = "node binary, other binary, n_links bigint"
_CELL_KEYS = ["list_id", "code_block", "query_block"]
_MAX_SAMPLE_ELEMENTS = 1 << 23
_PAIRS_PER_BATCH = 1 << 17
# A vector near a list boundary may use this multiple of the probe count that would suffice if
# every vector probed the same number of lists.
_BORDER_PROBES = 2
# Allows for rounding error in the single-precision lookup tables.
_TOLERANCE = 1e-4


def find_embedding_components(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    sample_size: int = 32_768,
    list_size: int = 4_096,
    block_size: int = 8_192,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` and ``component_id`` (the smallest connected id).

    Every edge has a cosine similarity of at least ``min_cosine``. The index is trained on at most
    ``sample_size`` distinct vectors, fewer if they are high-dimensional, and covers every row. The
    number of inverted lists grows to keep their mean size within ``list_size``. Enough lists are
    probed to reach roughly the given ``recall`` at the threshold, and higher for closer pairs.

    Vectors that are null, zero or contain a null or non-finite element have no edges. Shorter
    vectors are zero-padded. Duplicate rows match each other. Rows with a null ``vec_id`` are matched
    too, but ``component_id`` is null only if the component has no other id.
    """
    vector = col("embedding")
    hash_parts = (
        lpad(F.hex(xxhash64(lit(seed), vector)), 16, "0") for seed in range(2)
    )
    is_valid = is_finite(vector) & exists(vector, lambda x: x != 0)
    keyed = vectors.select("vec_id", vector, unhex(concat(*hash_parts)).alias("node"))
    distinct_vectors = keyed.filter(is_valid).groupBy("node")
    distinct_vectors = checkpoint_to_storage(
        distinct_vectors.agg(
            F.min("vec_id").alias("label"),
            count("*").alias("copies"),
            first(vector).alias("embedding"),
        )
    )
    edges = checkpoint_to_storage(
        _build_edges(
            distinct_vectors, min_cosine, recall, sample_size, list_size, block_size
        )
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = label_components(distinct_vectors.drop("embedding"), edges).join(
        degrees, "node", "left"
    )
    labelled = join_skewed(
        keyed.filter(is_valid).drop("embedding"), components, ["node"]
    ).select(
        "vec_id",
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        col("component").alias("component_id"),
    )
    return labelled.union(keyed.filter(~is_valid).select("vec_id", lit(0), "vec_id"))


def _build_edges(
    distinct_vectors: DataFrame,
    min_cosine: float,
    recall: float,
    sample_size: int,
    list_size: int,
    block_size: int,
) -> DataFrame:
    """Return each ``node``'s per-cell degree (``n_links``) and an ``other`` node in its component."""
    n_vectors, max_dim = distinct_vectors.agg(
        count("*"), F.max(size("embedding"))
    ).first()
    if not n_vectors:
        return empty_dataframe(distinct_vectors.sparkSession, _EDGES_SCHEMA)
    dim = SUBSPACE_WIDTH * math.ceil(max_dim / SUBSPACE_WIDTH)
    sample = _sample_vectors(distinct_vectors, n_vectors, dim, sample_size)
    n_lists = max(math.isqrt(n_vectors), math.ceil(n_vectors / list_size))
    # Training vectors lie closer to the centroids than others and would underestimate the probe count.
    n_holdout = len(sample) // 5
    quantizer = Quantizer.fit(sample[n_holdout:], n_lists)
    tuning_args = sample[: n_holdout or 1], min_cosine, recall
    n_probes = min(
        _BORDER_PROBES * quantizer.sufficient_probes(*tuning_args), quantizer.lists
    )
    index = checkpoint_to_storage(
        _index_vectors(
            distinct_vectors,
            quantizer,
            n_probes,
            quantizer.sufficient_margin(*tuning_args, n_probes),
        )
    )

    probes_by_list = index.select(posexplode("lists").alias("turn", "list_id")).groupBy(
        "list_id"
    )
    block_counts = probes_by_list.agg(
        ceil(count_if(col("turn") == 0) / block_size).alias("code_blocks"),
        ceil(count("*") / block_size).alias("query_blocks"),
    )
    block_counts = broadcast_if_small(
        checkpoint_to_storage(block_counts.filter(col("code_blocks") > 0))
    )

    def assign_cells(df: DataFrame, hashed_col: str, replicated_col: str) -> DataFrame:
        block_columns = {
            hashed_col: pmod(xxhash64("node"), f"{hashed_col}s"),
            replicated_col: explode_range(col(f"{replicated_col}s")),
        }
        assigned = join_skewed(df, block_counts, ["list_id"]).withColumns(block_columns)
        return assigned.drop("code_blocks", "query_blocks")

    def process_cell(members: pa.Table, queries: pa.Table) -> pa.Table:
        return _build_cell_edges(members, queries, quantizer, min_cosine)

    primary_list = col("lists")[0]
    members = assign_cells(
        index.withColumn("list_id", primary_list), "code_block", "query_block"
    )
    queries = index.select(
        "node",
        "copies",
        "embedding",
        primary_list.alias("home"),
        explode("lists").alias("list_id"),
    )
    queries = assign_cells(queries, "query_block", "code_block")
    return cogroup_by_cell(members, queries, _CELL_KEYS, process_cell, _EDGES_SCHEMA)


def _sample_vectors(
    distinct_vectors: DataFrame, n_vectors: int, dim: int, sample_size: int
) -> np.ndarray:
    n_samples = max(1, min(sample_size, _MAX_SAMPLE_ELEMENTS // dim))
    sampled = (
        distinct_vectors.filter(hash_uniform(0, "node") < (n_samples + 50) / n_vectors)
        .orderBy("node")
        .limit(n_samples)
    )
    return _to_unit_vectors(sampled.select("embedding").toArrow(), dim)


def _index_vectors(
    distinct_vectors: DataFrame, quantizer: Quantizer, n_probes: int, margin: float
) -> DataFrame:
    """Add each vector's probed ``lists``, and its ``code`` and quantisation ``error`` in the first."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            unit_vectors = _to_unit_vectors(batch, quantizer.width)
            list_ids = quantizer.nearest_lists(unit_vectors, n_probes, margin)
            codes, errors = quantizer.encode(unit_vectors, list_ids[:, 0])
            columns = [
                *batch.columns,
                to_list_array(list_ids),
                to_list_array(codes),
                errors,
            ]
            yield pa.record_batch(
                columns, names=[*batch.schema.names, "lists", "code", "error"]
            )

    vectors = distinct_vectors.select("node", "copies", "embedding")
    index_fields = "lists array<int>, code array<tinyint>, error double"
    indexed = vectors.mapInArrow(
        encode_batches, f"{vectors.schema.toDDL()}, {index_fields}"
    )
    return indexed.withColumn("lists", array_distinct("lists"))


def _build_cell_edges(
    members: pa.Table, queries: pa.Table, quantizer: Quantizer, min_cosine: float
) -> pa.Table:
    nodes = pa.concat_tables(
        [side.select(["node", "copies"]) for side in (members, queries)]
    )
    copies = nodes["copies"].to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    if len(members) and len(queries):
        for member_idx, query_idx in _find_similar_pairs(
            members, queries, quantizer, min_cosine
        ):
            query_idx = query_idx + len(members)
            np.add.at(degrees, member_idx, copies[query_idx])
            np.add.at(degrees, query_idx, copies[member_idx])
            labels = merge_labels(labels, member_idx, query_idx)
    edges = {
        "node": nodes["node"],
        "other": nodes["node"].take(labels),
        "n_links": degrees,
    }
    return pa.table(edges).filter(degrees > 0)


def _find_similar_pairs(
    members: pa.Table, queries: pa.Table, quantizer: Quantizer, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching (list member, query) pairs that no other cell reports.

    If a member is within the distance threshold, its code is within that distance plus its
    quantisation error, so the lookups have no false negatives. When two vectors probe each other's
    lists, the pair is emitted only for the query with the smaller key.
    """
    member_vectors = _to_unit_vectors(members, quantizer.width)
    query_vectors = _to_unit_vectors(queries, quantizer.width)
    codes = to_matrix(members["code"], quantizer.width // SUBSPACE_WIDTH, np.intp)
    probed_lists = to_matrix(
        members["lists"], longest(members["lists"]), np.int32, filler=-1
    )
    member_keys = np.array(members["node"].to_pylist(), "S16")
    query_keys = np.array(queries["node"].to_pylist(), "S16")
    primary_lists = queries["home"].to_numpy()
    radius = math.sqrt(2 - 2 * min_cosine) + members["error"].to_numpy()
    thresholds = (radius**2 + _TOLERANCE).astype(np.float32)[:, None]
    for batch in iter_slices(len(queries), max(64, _PAIRS_PER_BATCH // len(members))):
        is_candidate = (
            quantizer.squared_distances(codes, probed_lists[0, 0], query_vectors[batch])
            <= thresholds
        )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        cosines = member_vectors[rows] @ query_vectors[batch][columns].T
        row, column = np.nonzero(
            is_candidate[np.ix_(rows, columns)] & (cosines >= min_cosine)
        )
        member_idx = rows[row]
        query_idx = columns[column] + batch.start
        is_one_way = (probed_lists[member_idx] != primary_lists[query_idx, None]).all(
            axis=1
        )
        should_emit = is_one_way | (query_keys[query_idx] < member_keys[member_idx])
        yield member_idx[should_emit], query_idx[should_emit]


def _to_unit_vectors(table: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    return l2_normalize(to_matrix(table["embedding"], dim, np.float64))
