"""Select, sort and compare the suffixes of a sparse suffix array within a single task.

Every window of ``window_size`` bytes has one anchor (a minimizer), whose position depends only on
the window's content, so identical windows have anchors at the same offset. Only suffixes starting
at anchors are sorted. Each is truncated to its context: the span of the windows that selected the
anchor, which can start slightly before it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from shelfline.llm.arrays import iter_slices

_WINDOWS_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 2_048
# Multiply-add hash: an odd multiplier and an offset mix eight bytes into a word's upper bits.
_SCATTER = np.uint64(0x9E3779B97F4A7C15)
_OFFSET = np.uint64(0xD6E8FEB86659FD93)


def find_anchors(
    text: bytes, window_size: int, prefix_size: int
) -> tuple[list[tuple], list[tuple]]:
    """Return the anchors of a text and the spans where a whole context repeats within it.

    Each anchor is (hash of its first ``prefix_size`` bytes, position, context start, context end).
    Identical contexts are deduplicated, keeping the first, so periodic text yields few anchors.
    """
    anchors = []
    duplicate_spans = []
    first_starts = {}
    for pos, start, end in _iter_anchor_contexts(text, window_size, prefix_size):
        first_start = first_starts.setdefault(text[start:end], start)
        if first_start == start:
            anchors.append(
                (
                    xxhash.xxh3_64_intdigest(text[pos : pos + prefix_size]) >> 1,
                    pos,
                    start,
                    end,
                )
            )
        else:
            duplicate_spans += [(first_start, first_start + end - start), (start, end)]
            if len(duplicate_spans) % _WINDOWS_PER_BATCH < 2:
                duplicate_spans = _merge_spans(duplicate_spans)
    return anchors, _merge_spans(duplicate_spans)


def _iter_anchor_contexts(
    text: bytes, window_size: int, prefix_size: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (anchor, start, end), anchoring windows at the leftmost min hash where a prefix fits."""
    num_candidates = window_size - prefix_size + 1
    ngrams = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)
    ngram_mask = np.uint64((1 << 8 * min(8, prefix_size)) - 1)
    position_mask = np.uint64((1 << 32) - 1)
    for windows in iter_slices(len(text) - window_size + 1, _WINDOWS_PER_BATCH):
        positions = np.arange(
            windows.start, windows.stop + num_candidates - 1, dtype=np.uint64
        )
        hashes = (
            ngrams[windows.start :][: len(positions)] & ngram_mask
        ) * _SCATTER + _OFFSET
        minima = hashes & ~position_mask | positions
        covered = 1
        while step := min(covered, num_candidates - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        bounds = np.concatenate(
            [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
        )
        starts = bounds[:-1] + windows.start
        ends = bounds[1:] + (windows.start + window_size - 1)
        anchors = minima[bounds[:-1]] & position_mask
        yield from zip(anchors.tolist(), starts.tolist(), ends.tolist(), strict=True)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


@dataclass(frozen=True)
class Strings:
    """Byte strings stored as matrix rows, zero-padded to whole 8-byte words, with their lengths."""

    matrix: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes]) -> "Strings":
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        width = 8 * (sizes.max(initial=0) // 8 + 1)
        return cls(
            np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width), sizes
        )

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length, in bytes, for each pair of strings."""
        lcp = np.minimum(self.sizes[left], self.sizes[right])
        for batch in iter_slices(len(left), _PAIRS_PER_BATCH):
            mismatches = self.matrix[left[batch]] != self.matrix[right[batch]]
            mismatches[:, -1] = True
            lcp[batch] = np.minimum(lcp[batch], mismatches.argmax(axis=1))
        return lcp


def multikey_quicksort(strings: Strings) -> np.ndarray:
    """Return the indices that sort the strings lexicographically (Bentley and Sedgewick, 1997).

    Each range is partitioned three ways around an 8-byte pivot word, and only the equal partition
    advances to the next word. All unsorted ranges are processed in one vectorized step.
    """
    words = np.column_stack(
        [strings.matrix.view(">u8"), strings.sizes.astype(np.uint64)]
    )
    order = np.arange(len(words))
    positions = np.arange(len(words))
    depth = np.zeros_like(order)
    range_ids = np.zeros_like(order)
    while len(positions):
        starts, sizes = _find_runs(range_ids)
        word = words[order[positions], depth]
        pivot = np.repeat(word[starts + sizes // 2], sizes)
        partition_ids = 3 * np.repeat(starts, sizes) + (word >= pivot) + (word > pivot)
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions] = order[positions[permutation]]
        depth = (depth + (word == pivot))[permutation]
        range_ids = partition_ids[permutation]
        is_active = _is_in_repeated_run(range_ids) & (depth < words.shape[1])
        positions = positions[is_active]
        depth = depth[is_active]
        range_ids = range_ids[is_active]
    return order


def find_duplicate_extents(
    left_contexts: pa.ChunkedArray,
    suffixes: pa.ChunkedArray,
    window_size: int,
    prefix_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far windows shared with another context extend before and after each anchor.

    Among suffixes with the same k preceding bytes, each suffix's longest match is adjacent to it in
    sorted order. Each pass therefore compares adjacent suffixes, then stably partitions each group
    on the nearest preceding byte where its members differ.
    """
    backward = Strings.of([context[::-1] for context in left_contexts.to_pylist()])
    forward = Strings.of(suffixes.to_pylist())
    order = multikey_quicksort(forward)
    group_ids = np.cumsum(
        np.append(False, forward.common_prefixes(order[:-1], order[1:]) < prefix_size)
    )
    extents, lcp = np.zeros((2, 2, len(order)), np.int64)
    compared_with = np.full(len(order), -1)
    while (is_active := _is_in_repeated_run(group_ids)).any():
        order = order[is_active]
        group_ids = group_ids[is_active]
        is_same_group = group_ids[:-1] == group_ids[1:]
        predecessors = order[:-1][is_same_group]
        successors = order[1:][is_same_group]
        is_new_pair = compared_with[successors] != predecessors
        left, right = predecessors[is_new_pair], successors[is_new_pair]
        compared_with[right] = left
        lcp[:, right] = [
            side.common_prefixes(left, right) for side in (backward, forward)
        ]
        match_lengths = lcp[:, right] * (lcp[:, right].sum(axis=0) >= window_size)
        for indices in (left, right):
            extents[:, indices] = np.maximum(extents[:, indices], match_lengths)

        starts, sizes = _find_runs(group_ids)
        group_lcp = np.minimum.reduceat(
            lcp[0, successors], starts - np.arange(len(starts))
        )
        depth = np.repeat(group_lcp, sizes)
        group_ids = 256 * np.repeat(starts, sizes) + backward.matrix[order, depth]
        remaining = np.flatnonzero(depth < backward.sizes[order])
        permutation = remaining[np.argsort(group_ids[remaining], kind="stable")]
        order = order[permutation]
        group_ids = group_ids[permutation]
    return extents[0], extents[1]


def _find_runs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal labels. Labels must be non-negative."""
    starts = np.flatnonzero(np.diff(labels, prepend=-1))
    return starts, np.diff(starts, append=len(labels))


def _is_in_repeated_run(labels: np.ndarray) -> np.ndarray:
    _, sizes = _find_runs(labels)
    return np.repeat(sizes > 1, sizes)
