"""Tests for embedding deduplication against exact pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from shelfline.llm import queries
from shelfline.llm.embedding_dedup import find_embedding_components
from shelfline.llm.quantizer import Quantizer, l2_normalize
from tests.llm import samples


def exact_adjacency_matrix(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)


def noisy_copies(seed, originals, copies, noise):
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.normal(size=(originals, 64)), copies, axis=0)
    return centres + noise * rng.normal(size=centres.shape)


def collect_embedding_groups(spark, matrix, **options):
    df = samples.make_embeddings(spark, list(enumerate(matrix.tolist())), "double")
    return np.array(sorted(find_embedding_components(df, **options).collect()))


def test_near_duplicate_embeddings_match_brute_force(spark):
    rows = sorted(samples.table_rows("embeddings"), key=lambda row: row["vec_id"])
    adjacency = exact_adjacency_matrix(np.array([row["embedding"] for row in rows]))
    ids = [row["vec_id"] for row in rows]
    component_ids = samples.min_reachable_ids(ids, lambda a, b: adjacency[a, b])
    expected = zip(
        ids,
        adjacency.sum(axis=1),
        component_ids,
        np.equal(ids, component_ids),
        strict=True,
    )
    actual = queries.near_duplicate_embeddings(spark, samples.data_folder()).collect()
    assert sorted(map(tuple, actual)) == list(expected)


@pytest.mark.parametrize(
    "list_size", [4_096, 8], ids=["centres alone", "shifted centres"]
)
def test_recall_of_pairs_close_to_the_threshold(spark, list_size):
    matrix = noisy_copies(0, originals=2_000, copies=2, noise=0.33)
    actual = collect_embedding_groups(
        spark, matrix, sample_size=1_000, list_size=list_size
    )[:, 1]
    expected = exact_adjacency_matrix(matrix).sum(1)
    assert (actual <= expected).all() and 1_000 < expected.sum() < 3_000
    assert actual.sum() >= 0.97 * expected.sum()


def test_counts_each_edge_once_when_dense_cluster_spans_blocks(spark):
    cluster = noisy_copies(1, originals=1, copies=200, noise=0.1)
    matrix = np.vstack(
        [noisy_copies(2, 200, 2, 0.1), cluster, cluster[:30], cluster[:1].repeat(50, 0)]
    )
    actual = collect_embedding_groups(spark, matrix, block_size=40)
    adjacency = exact_adjacency_matrix(matrix)
    assert actual[:, 1].tolist() == adjacency.sum(axis=1).tolist()
    ids = list(range(len(matrix)))
    assert actual[:, 2].tolist() == samples.min_reachable_ids(
        ids, lambda a, b: adjacency[a, b]
    )


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf],
    ]
    rows = list(enumerate([*invalid, [-1.0, 0.0]], start=10))
    rows += [
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (None, [1e-300]),
        (None, None),
    ]
    actual = find_embedding_components(
        samples.make_embeddings(spark, rows, "double")
    ).collect()
    expected = [(vec_id, 0, vec_id) for vec_id in [*range(10, 19), None]]
    expected += [(3, 3, 2), (3, 3, 2), (2, 3, 2), (None, 3, 2)]
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_handles_empty_and_single_row_tables(spark, rows):
    actual = find_embedding_components(samples.make_embeddings(spark, rows)).collect()
    assert list(map(tuple, actual)) == [(1, 0, 1)] * len(rows)


def test_distance_estimates_are_within_quantization_error():
    vectors = l2_normalize(noisy_copies(3, 500, 1, 0.0))
    quantizer = Quantizer.fit(vectors, lists=1)
    codes, errors = quantizer.encode(vectors, np.zeros(len(vectors), int))
    estimates = np.sqrt(quantizer.squared_distances(codes, 0, vectors))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (
        np.abs(estimates - distances) <= errors[:, None] + 1e-5
    ).all() and errors.mean() < 0.5


def test_inverted_lists_are_ranked_by_centroid_distance():
    vectors = l2_normalize(noisy_copies(4, 200, 1, 0.0))
    quantizer = Quantizer.fit(vectors[:120], lists=100)
    distances = np.linalg.norm(
        vectors[:, None] - quantizer.midpoints(np.arange(100)), axis=2
    )
    ranked = np.take_along_axis(
        distances, quantizer.nearest_lists(vectors, 100), axis=1
    )
    assert len(quantizer.shifts) > 1 and ranked == pytest.approx(
        np.sort(distances), abs=1e-5
    )


def test_more_lists_than_training_vectors_still_reduces_candidate_pairs():
    train, test = np.split(l2_normalize(noisy_copies(5, 7_000, 1, 0.0)), [3_000])

    def estimate_candidate_fraction(n_lists):
        quantizer = Quantizer.fit(train, n_lists)
        probed = quantizer.nearest_lists(
            test, quantizer.sufficient_probes(test, 0.9, 0.95)
        )
        list_sizes = np.bincount(probed[::2, 0], minlength=quantizer.lists)
        return list_sizes[probed[1::2]].sum(axis=1).mean() / list_sizes.sum()

    assert estimate_candidate_fraction(32_000) < estimate_candidate_fraction(500) / 5


def test_margin_reduces_probes_at_same_recall():
    rng = np.random.default_rng(6)
    vectors = l2_normalize(
        rng.permutation(noisy_copies(6, originals=50, copies=200, noise=1.5))
    )
    train, validation, test = np.split(vectors, [4_000, 6_000])
    quantizer = Quantizer.fit(train, lists=100)
    n_probes = quantizer.sufficient_probes(validation, 0.9, 0.995)
    margin = quantizer.sufficient_margin(validation, 0.9, 0.995, 2 * n_probes)
    noise = rng.normal(size=test.shape)
    orthogonal = l2_normalize(noise - (noise * test).sum(axis=1, keepdims=True) * test)
    rotated = 0.9 * test + math.sqrt(1 - 0.9**2) * orthogonal
    test_lists, rotated_lists = (
        quantizer.nearest_lists(batch, 2 * n_probes, margin)
        for batch in (test, rotated)
    )
    assert (
        (test_lists == rotated_lists[:, :1]) | (rotated_lists == test_lists[:, :1])
    ).any(axis=1).mean() >= 0.99
    assert np.mean([len(set(list_ids)) for list_ids in test_lists]) < 0.7 * n_probes
