"""Link 64-bit fingerprints within a Hamming distance using a binary trie self-join.

The join traverses pairs of trie nodes, computes the Hamming distance between their prefixes, and
prunes a pair as soon as it exceeds the maximum distance.

Fingerprints within d bits match exactly in one of d + 1 blocks. There is one trie per block, with
that block first, so traversal starts from each node below the block paired with itself. Spark
splits node pairs that are too large for one task, and the rest are joined locally within tasks.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from shelfline.llm.arrays import (
    Batches,
    mark_group_starts,
    iter_slices,
    rebatch_by_group,
)
from shelfline.llm.frames import checkpoint_to_storage
from shelfline.operators.components import merge_labels
from shelfline.operators.skew import broadcast_if_small, join_skewed

# A node pair is keyed by its trie, depth, smaller prefix, and the XOR of the two prefixes.
_NODE_PAIR_KEYS = ["trie", "depth", "prefix", "difference"]
_BITS_PER_DESCENT = 2
_ROWS_PER_FOREST = 100_000
_PAIRS_PER_STEP = 200_000


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, rows_per_task: int = 600_000
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect fingerprints within ``max_distance``.

    ``fingerprints`` must have distinct ``node`` values. Each task reduces its matching pairs to a
    spanning forest, which preserves the connected components and keeps the edge count linear in
    the size of a near-duplicate cluster.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must lie between 0 and 63 bits")

    def build_partition_edges(batches: Batches) -> Batches:
        for members in rebatch_by_group(
            batches, _NODE_PAIR_KEYS, min(rows_per_task, _ROWS_PER_FOREST)
        ):
            nodes = members["node"].to_numpy()
            labels = np.arange(len(members))
            for left, right in _find_close_pairs(members, max_distance):
                labels = merge_labels(labels, left, right)
            has_edge = nodes != nodes[labels]
            yield pa.record_batch(
                {"node": nodes[has_edge], "other": nodes[labels][has_edge]}
            )

    levels = _iter_node_pairs(fingerprints, max_distance, max(2, rows_per_task))
    members = functools.reduce(DataFrame.unionByName, levels)
    sorted_members = members.repartition(*_NODE_PAIR_KEYS).sortWithinPartitions(
        *_NODE_PAIR_KEYS, "side", "key"
    )
    return sorted_members.mapInArrow(build_partition_edges, "node bigint, other bigint")


def _iter_node_pairs(
    fingerprints: DataFrame, max_distance: int, max_rows: int
) -> Iterator[DataFrame]:
    """Yield, for each depth, the fingerprints under node pairs with at most ``max_rows`` rows."""
    depth = 64 // (max_distance + 1)
    keys = array(
        *(_rotate_left(col("node"), trie * depth) for trie in range(max_distance + 1))
    )
    members = fingerprints.select(
        "node",
        posexplode(keys).alias("trie", "key"),
        lit(0).cast("bigint").alias("difference"),
    )
    while True:
        prefix = shiftrightunsigned("key", 64 - depth)
        min_prefix = least(prefix, prefix.bitwiseXOR(col("difference")))
        keyed = members.withColumns(
            {"depth": lit(depth), "prefix": min_prefix, "side": prefix != min_prefix}
        )
        can_match = (col("difference") == 0) | (F.min("side") != F.max("side"))
        sizes = keyed.groupBy(_NODE_PAIR_KEYS).agg(
            count("*").alias("size"), can_match.alias("can_match")
        )
        oversized = checkpoint_to_storage(sizes.filter(col("size") > max_rows))
        if oversized.isEmpty():
            yield keyed
            return
        oversized = broadcast_if_small(oversized)
        yield join_skewed(keyed, oversized, _NODE_PAIR_KEYS, "anti")
        step = min(_BITS_PER_DESCENT, 64 - depth)
        child_diffs = [
            shiftleft("difference", step) + bits for bits in range(1 << step)
        ]
        children = join_skewed(
            keyed, oversized.filter("can_match"), _NODE_PAIR_KEYS, "semi"
        ).select(
            "node", "trie", "key", explode(array(*child_diffs)).alias("difference")
        )
        members, depth = (
            checkpoint_to_storage(
                children.filter(bit_count("difference") <= max_distance)
            ),
            depth + step,
        )


def _rotate_left(bits: Column, shift: int) -> Column:
    return shiftleft(bits, shift).bitwiseOR(shiftrightunsigned(bits, (64 - shift) % 64))


def _find_close_pairs(
    members: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return the row index pairs within ``max_distance`` bits, for each node pair in the table."""
    starts = np.flatnonzero(mark_group_starts(members, [*_NODE_PAIR_KEYS, "side"]))
    forest = TrieForest(members["key"].to_numpy().view(np.uint64), starts)
    self_pairs = np.flatnonzero(members["difference"].to_numpy()[starts] == 0)
    right_sides = np.flatnonzero(~mark_group_starts(members, _NODE_PAIR_KEYS)[starts])
    left = forest.roots[np.concatenate([self_pairs, right_sides - 1])]
    right = forest.roots[np.concatenate([self_pairs, right_sides])]
    return forest.join(left, right, max_distance)


class TrieForest:
    """Path-compressed binary tries over runs of ascending keys that begin at ``starts``.

    For i < len(keys), node i is the leaf for key i. The rest are internal nodes, each numbered
    len(keys) plus the index of the last key in its left subtree.
    """

    def __init__(self, keys: np.ndarray, starts: np.ndarray):
        self.leaves = len(keys)
        open_bits = keys ^ np.roll(keys, -1)
        for shift in (1, 2, 4, 8, 16, 32):
            open_bits |= open_bits >> np.uint64(shift)
        self.key = np.tile(keys, 2)
        self.open_bits = np.concatenate([np.zeros_like(keys), open_bits])
        self.branches = np.zeros((2, 2 * len(keys)), np.int64)

        heights = np.bitwise_count(open_bits).astype(np.int64) * len(keys) + np.arange(
            len(keys)
        )
        first = starts
        last = np.append(starts[1:], len(keys)) - 1
        self.roots = nodes = self._tops(heights, first, last)
        while (is_internal := nodes >= self.leaves).any():
            parents = nodes[is_internal]
            first = np.column_stack(
                [first[is_internal], parents - self.leaves + 1]
            ).ravel()
            last = np.column_stack([parents - self.leaves, last[is_internal]]).ravel()
            nodes = self._tops(heights, first, last)
            self.branches[:, parents] = nodes.reshape(-1, 2).T

    def join(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs of distinct leaves within ``max_distance`` under the given node pairs."""
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            prefix_mask = ~(self.open_bits[left] | self.open_bits[right])
            distances = np.bitwise_count(
                (self.key[left] ^ self.key[right]) & prefix_mask
            )
            left, right = (
                left[distances <= max_distance],
                right[distances <= max_distance],
            )
            is_higher = self.open_bits[left] >= self.open_bits[right]
            upper = np.where(is_higher, left, right)
            lower = np.where(is_higher, right, left)
            is_internal = upper >= self.leaves
            is_same = upper == lower
            if (is_match := ~is_internal & ~is_same).any():
                yield upper[is_match], lower[is_match]
            zero_child, one_child = self.branches[:, upper[is_internal & is_same]]
            upper = upper[is_internal & ~is_same]
            lower = lower[is_internal & ~is_same]
            left = np.concatenate(
                [zero_child, zero_child, one_child, *self.branches[:, upper]]
            )
            right = np.concatenate([zero_child, one_child, one_child, lower, lower])
            stack += [
                (left[part], right[part])
                for part in iter_slices(len(left), _PAIRS_PER_STEP)
            ]

    def _tops(
        self, heights: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return each key range's root: its only leaf, or the node at its highest differing bit."""
        max_heights = np.maximum.reduceat(
            heights, np.column_stack([first, last]).ravel()
        )[::2]
        return np.where(first == last, first, self.leaves + max_heights % self.leaves)
