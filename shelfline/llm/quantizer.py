"""Inverted file index with product quantisation (IVF-PQ) for unit vectors (Jégou et al., 2011).

Each vector is assigned to the inverted list with the nearest centroid. A list centroid is a coarse
centroid plus a shift from a set shared by all coarse centroids (Babenko and Lempitsky, 2016), so a
small sample can produce millions of lists. The residual is split into subspaces, and each subvector
is encoded as the index of its nearest codeword.
"""

import math
from dataclasses import dataclass

import numpy as np

from shelfline.llm.arrays import iter_slices

SUBSPACE_WIDTH = 4
_NUM_CODEWORDS = 64
_ROWS_PER_CENTROID = 6
_ROWS_PER_CODEWORD = 100
_DISTANCES_PER_BATCH = 1 << 20
_K_MEANS_ITERATIONS = 8
_CALIBRATION_PAIRS = 4_000


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, even if squaring their components would overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ quantiser with one inverted list per (coarse centroid, shift) pair.

    ``codebooks`` is indexed by subspace, codeword and coordinate.
    """

    centres: np.ndarray
    shifts: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "Quantizer":
        """Run k-means on shuffled unit vectors whose dimension is a multiple of ``SUBSPACE_WIDTH``.

        Fits as many coarse centroids as the sample supports, and enough shifts to reach ``lists``.
        """
        sample, max_centroids = sample.astype(np.float32), max(
            1, len(sample) // _ROWS_PER_CENTROID
        )
        centres = _fit_k_means(sample, min(lists, max_centroids))
        # The first rows seeded the coarse centroids, so seed the shifts from the last rows.
        coarse_residuals = (sample - centres[_find_nearest_centroids(sample, centres)])[
            ::-1
        ]
        shifts = _fit_k_means(
            coarse_residuals, min(math.ceil(lists / len(centres)), max_centroids)
        )
        pq_sample = coarse_residuals[: _NUM_CODEWORDS * _ROWS_PER_CODEWORD]
        residuals = _split_subspaces(
            pq_sample - shifts[_find_nearest_centroids(pq_sample, shifts)]
        )
        return cls(
            centres,
            shifts,
            np.stack(
                [_fit_k_means(subspace, _NUM_CODEWORDS) for subspace in residuals]
            ),
        )

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    @property
    def lists(self) -> int:
        return len(self.centres) * len(self.shifts)

    def midpoints(self, lists: np.ndarray | int) -> np.ndarray:
        """Return the centroids of the given lists, from which residuals are computed."""
        centre_id, shift_id = np.divmod(lists, len(self.shifts))
        return self.centres[centre_id] + self.shifts[shift_id]

    def nearest_lists(
        self, vectors: np.ndarray, num_probes: int, margin: float = math.inf
    ) -> np.ndarray:
        """Return each vector's ``num_probes`` nearest lists, nearest first.

        Only the ``num_probes`` nearest coarse centroids are searched. Lists whose squared distance
        exceeds the minimum by more than ``margin`` are replaced with the nearest list.
        """
        lists, extra_distances = self._ranked_lists(vectors, num_probes)
        return np.where(extra_distances <= margin, lists, lists[:, :1])

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes and reconstruction errors of vectors in their assigned lists."""
        subspaces = _split_subspaces(vectors - self.midpoints(lists))
        codes = np.stack(list(map(_find_nearest_centroids, subspaces, self.codebooks)))
        errors = subspaces - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.int8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def squared_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from each code in a list to each uncompressed query.

        Uses asymmetric distance computation, with one table lookup per subspace.
        """
        residuals = (queries - self.midpoints(list_id)).astype(np.float32)
        distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        subspaces = _split_subspaces(residuals)
        for subspace, codebook, code in zip(
            subspaces, self.codebooks, codes.T, strict=True
        ):
            lookup_table = (codebook**2).sum(
                axis=1, keepdims=True
            ) - 2 * codebook @ subspace.T
            distances += lookup_table[code]
        return distances

    def sufficient_probes(
        self, sample: np.ndarray, cosine: float, recall: float
    ) -> int:
        """Return the minimum probe count that achieves ``recall`` on pairs at exactly ``cosine``.

        Each pair is a sample vector and a copy rotated in a random direction. A pair is retrieved
        if either vector probes the other's list.
        """
        vectors, rotated = _generate_pairs_at_cosine(sample, cosine)
        num_probes = 1
        while num_probes < self.lists:
            num_probes = min(4 * num_probes, self.lists)
            left, right = (
                self.nearest_lists(side, num_probes) for side in (vectors, rotated)
            )
            is_retrieved = np.logical_or.accumulate(
                (left == right[:, :1]) | (right == left[:, :1]), 1
            )
            if (meets_recall := is_retrieved.mean(axis=0) >= recall).any():
                return int(meets_recall.argmax()) + 1
        return self.lists

    def sufficient_margin(
        self, sample: np.ndarray, cosine: float, recall: float, num_probes: int
    ) -> float:
        """Return the minimum margin that achieves ``recall`` at ``cosine`` within ``num_probes``.

        With this margin, vectors far from a cell boundary probe few lists and those near one many.
        """
        left, right = (
            self._ranked_lists(side, num_probes)
            for side in _generate_pairs_at_cosine(sample, cosine)
        )
        required_margins = (
            np.where(lists == other_lists[:, :1], extra_distances, np.inf).min(axis=1)
            for (lists, extra_distances), (other_lists, _) in (
                (left, right),
                (right, left),
            )
        )
        return float(
            np.quantile(np.minimum(*required_margins), recall, method="higher")
        )

    def _ranked_lists(
        self, vectors: np.ndarray, num_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest lists and their squared distances in excess of the minimum."""
        cross_terms = 2 * self.centres @ self.shifts.T
        num_shifts = len(self.shifts)
        batch_size = _DISTANCES_PER_BATCH // (
            len(self.centres) + num_probes * num_shifts
        )
        lists = []
        distances = []
        for batch_slice in iter_slices(len(vectors), batch_size + 1):
            centre_distances = _partial_squared_distances(
                vectors[batch_slice], self.centres
            )
            centre_ids = np.argsort(centre_distances, axis=1)[:, :num_probes]
            list_distances = (
                np.take_along_axis(centre_distances, centre_ids, axis=1)[:, :, None]
                + cross_terms[centre_ids]
            )
            list_distances = (
                list_distances
                + _partial_squared_distances(vectors[batch_slice], self.shifts)[:, None]
            ).reshape(len(centre_ids), -1)
            order = np.argsort(list_distances)[:, :num_probes]
            lists.append(
                np.take_along_axis(centre_ids, order // num_shifts, axis=1) * num_shifts
                + order % num_shifts
            )
            distances.append(np.take_along_axis(list_distances, order, axis=1))
        distances = np.concatenate(distances)
        return np.concatenate(lists).astype(np.int32), distances - distances[:, :1]


def _generate_pairs_at_cosine(
    sample: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.resize(sample, (_CALIBRATION_PAIRS, sample.shape[1]))
    noise = np.random.default_rng(0).normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return vectors, cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _partial_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute squared distances to the centroids, omitting each point's squared norm."""
    return (centres**2).sum(axis=1) - points.astype(np.float32) @ (2 * centres.T)


def _find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    slices = iter_slices(len(points), _DISTANCES_PER_BATCH // len(centres) + 1)
    return np.concatenate(
        [
            _partial_squared_distances(points[batch_slice], centres).argmin(axis=1)
            for batch_slice in slices
        ]
    )


def _fit_k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centres = points[:num_clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centres)
        sizes = np.bincount(assignments, minlength=len(centres))
        sums = np.column_stack(
            [np.bincount(assignments, coords, len(centres)) for coords in points.T]
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
