"""Connected components for graphs of any size and diameter.

Each iteration runs a large-star and a small-star step (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014), so even long chains converge in few iterations. Before each iteration,
every task contracts its local edges, and leaf nodes are pruned, to inherit their parent's root
later. The graph therefore shrinks with every iteration, and converged components need no further
work.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least, when

from shelfline.operators.skew import join_skewed
from shelfline.workspace import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest node) and the component's ``size``.

    ``edges`` has the columns ``node`` and ``other``. Every node must appear in ``node`` at least
    once, with a self-loop if necessary.
    """
    edges = materialize(edges.distinct())
    members = (
        edges.select("node")
        .distinct()
        .join(component_roots(edges, edges_per_task), "node", "left")
        .select("node", coalesce("root", "node").alias("component"))
    )
    sizes = members.groupBy("component").agg(count("*").alias("size"))
    return join_skewed(members, sizes, ["component"]).select(
        "node", "component", "size"
    )


def component_roots(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has the non-null columns ``node`` and ``other``, of numeric, string or binary
    type. Each task buffers about ``edges_per_task`` edges at a time.
    """
    edges = input_edges.filter(F.col("node") != F.col("other")).select(
        greatest("node", "other").alias("child"), least("node", "other").alias("parent")
    )
    leaf_layers = []
    while True:
        contracted = materialize(_contract(materialize(edges), edges_per_task))
        inner_nodes = _inner_nodes(contracted)
        if inner_nodes.isEmpty():
            break
        leaf_layers.append(join_skewed(contracted, inner_nodes, ["child"], "anti"))
        inner_edges = materialize(
            join_skewed(contracted, inner_nodes, ["child"], "semi")
        )
        edges = _small_star(_large_star(inner_edges))
    roots = contracted
    for leaves in reversed(leaf_layers):
        roots = materialize(roots.union(_shortcut_parents(leaves, roots)))
    return roots.toDF("node", "root")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the component labels after adding the edges between ``left`` and ``right``.

    A label is the smallest index in its component. This is a vectorized union-find: each label is
    attached to its smallest neighbour, then pointer jumping compresses every path to one step.
    """
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _inner_nodes(edges: DataFrame) -> DataFrame:
    """Return each non-leaf ``child``: one with multiple parents or a child of its own."""
    endpoints = edges.unpivot([], ["child", "parent"], "end", "node")
    is_inner = bool_or(F.col("end") == "child") & (count("*") > 1)
    nodes = endpoints.groupBy(F.col("node").alias("child")).agg(
        is_inner.alias("is_inner")
    )
    return nodes.filter("is_inner").select("child")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _shortcut_parents(edges: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Replace each edge's parent with the node that ``ancestors`` maps it to, if any."""
    joined = join_skewed(edges, ancestors.toDF("parent", "above"), ["parent"], "left")
    return joined.select("child", coalesce("above", "parent").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's children to that node's smallest parent."""
    return _shortcut_parents(edges, _min_parents(edges)).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = join_skewed(edges, _min_parents(edges), ["child"])
    new_child = when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(
        new_child.alias("child"), F.col("least").alias("parent")
    ).distinct()


def _contract(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract each partition's edges into star graphs, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _build_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(pa.Table.from_batches(buffer))

    n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    return edges.coalesce(n_partitions).mapInArrow(contract_partition, edges.schema)


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes = (
        pa.chunked_array(edges["child"].chunks + edges["parent"].chunks).unique().sort()
    )
    indices = np.arange(len(nodes))
    roots = merge_labels(
        indices, *(pc.index_in(col, nodes).to_numpy() for col in edges.columns)
    )
    children = np.flatnonzero(roots != indices)
    return pa.record_batch(
        {"child": nodes.take(children), "parent": nodes.take(roots[children])}
    )
