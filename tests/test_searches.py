"""Tests that compare the similarity joins and searches with brute-force all-pairs results."""

import itertools
import random
import re
import unicodedata

import numpy as np
import pytest

from shelfline.catalogue.queries import frequent_tag_sets
from shelfline.matching import queries
from shelfline.matching.similar_tags import score_candidate_sets, nearest_titles
from shelfline.operators.components import connected_components
from shelfline.operators.edit_join import edit_distance_self_join
from tests.brute_force.feed import components
from tests.brute_force.tables import group_by, n_distinct, values
from tests.helpers import collect_rows


def edit_distance(left, right, max_edits):
    """Return the Levenshtein distance, or some value above ``max_edits`` if it exceeds that."""
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right or max_edits == 0:
        return max(len(left), len(right))
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return 1 + min(edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)


def find_all_near_pairs(texts, max_edits):
    pairs = itertools.combinations(sorted(texts), 2)
    return [
        (*pair, distance)
        for pair in pairs
        if (distance := edit_distance(*pair, max_edits)) <= max_edits
    ]


def check_and_score_neighbours(rows, tag_sets, top_k=5, min_similarity=0.5):
    """Validate the neighbours and return their total Jaccard similarity relative to exact top-k."""
    neighbours = group_by(
        sorted(rows, key=lambda row: row["neighbour_rank"]), "manga_id"
    )
    assert n_distinct(rows, "manga_id", "neighbour_id") == len(rows)
    index_by_id = {key: idx for idx, key in enumerate(tag_sets)}
    vocabulary = set().union(*tag_sets.values())
    matrix = np.array(
        [[tag in tags for tag in vocabulary] for tags in tag_sets.values()]
    ).T.copy()
    sizes, optimal_sum = matrix.sum(axis=0), 0
    for manga_id, idx in index_by_id.items():
        overlaps = matrix[matrix[:, idx]].sum(axis=0)
        jaccard = overlaps / (sizes + sizes[idx] - overlaps)
        jaccard[idx] = 0
        optimal_sum += np.sort(jaccard[jaccard >= min_similarity])[-top_k:].sum()
        expected = [
            jaccard[index_by_id[row["neighbour_id"]]] for row in neighbours[manga_id]
        ]
        ranked = [
            values(row, "neighbour_rank", "similarity") for row in neighbours[manga_id]
        ]
        assert ranked == list(enumerate(expected, start=1)) and len(ranked) <= top_k
        assert (
            expected == sorted(expected, reverse=True)
            and min(expected, default=1) >= min_similarity
        )
    return sum(row["similarity"] for row in rows) / optimal_sum


def make_tags_df(spark, tag_sets):
    rows = [(manga_id, sorted(tags)) for manga_id, tags in tag_sets.items()]
    return spark.createDataFrame(rows, "manga_id string, tags array<string>")


def test_near_duplicate_title_pairs_match_brute_force(spark, tables):
    by_title = group_by(
        [row for row in tables.ods_manga if len(row["title"] or "") >= 10], "title"
    )
    expected = [
        (
            a,
            b,
            distance,
            n_distinct(by_title[a], "manga_id"),
            n_distinct(by_title[b], "manga_id"),
        )
        for a, b, distance in find_all_near_pairs(by_title, 2)
    ]
    assert (
        sorted(queries.near_duplicate_title_pairs(spark, tables.folder).collect())
        == expected
    )


@pytest.mark.parametrize(("max_edits", "crowd"), [(2, 2), (1, 1), (3, 50)])
def test_edit_join_is_exact_for_any_bucket_split_threshold(spark, max_edits, crowd):
    rng = random.Random(max_edits)
    texts = {"".join(rng.choices("a😀", k=rng.randint(0, 9))) for _ in range(150)}
    texts |= {f"The Long Road, Volume {i}" for i in range(0, 1200, 17)}
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert sorted(
        edit_distance_self_join(texts_df, max_edits, crowd).collect()
    ) == find_all_near_pairs(texts, max_edits)


def test_edit_join_splits_oversized_bucket_of_long_titles(spark):
    prefix = "".join(random.Random(3).choices("abcdefgh ", k=900))
    texts = {f"{prefix} {i}" for i in range(0, 2000, 23)} | {f"{prefix[1:]} 23"}
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert sorted(edit_distance_self_join(texts_df).collect()) == find_all_near_pairs(
        texts, 2
    )


@pytest.mark.parametrize("min_similarity", [0.3, 0.7])
def test_finds_neighbours_among_small_and_large_tag_sets(spark, min_similarity):
    rng = random.Random(min_similarity)
    tag_sets = {
        str(key): set(rng.sample("abcdefghijklmn", rng.randint(1, 12)))
        for key in range(90)
    }
    tag_sets |= {f"copy {key}": tag_sets["0"] for key in range(45)}
    neighbours_df = nearest_titles(make_tags_df(spark, tag_sets), 3, min_similarity)
    assert (
        check_and_score_neighbours(
            collect_rows(neighbours_df), tag_sets, 3, min_similarity
        )
        >= 0.99
    )


def test_finds_neighbours_among_large_near_duplicate_tag_sets(spark):
    rng = random.Random(7)
    tag_sets = {
        str(key): {*"abcdefghijkl", *map(str, rng.sample(range(40), 2))}
        for key in range(200)
    }
    assert (
        check_and_score_neighbours(
            collect_rows(nearest_titles(make_tags_df(spark, tag_sets))), tag_sets
        )
        >= 0.99
    )


@pytest.mark.parametrize("count", [1_000, 16_000])
def test_large_tag_sets_have_linear_candidate_count_and_exact_neighbours(spark, count):
    rng = np.random.default_rng(0)
    weights = 1 / np.arange(2, 302)
    samples = (
        rng.choice(300, 12, replace=False, p=weights / weights.sum())
        for _ in range(count)
    )
    tag_sets = {str(key): set(map(str, tags)) for key, tags in enumerate(samples)}
    tags_df = make_tags_df(spark, tag_sets)
    assert (
        score_candidate_sets(tags_df.toDF("set_id", "tags"), bands=2, reach=8).count()
        <= 16 * count
    )
    assert check_and_score_neighbours(
        collect_rows(nearest_titles(tags_df)), tag_sets
    ) == pytest.approx(1, abs=1e-9)


def find_exact_neighbours(tag_sets, top_k, min_similarity):
    for key, tags in tag_sets.items():
        scored = [
            (-len(tags & tag_sets[other]) / len(tags | tag_sets[other]), other)
            for other in tag_sets
        ]
        candidates = sorted(
            pair for pair in scored if pair[1] != key and -pair[0] >= min_similarity
        )
        for rank, (neg_similarity, other) in enumerate(candidates[:top_k], start=1):
            yield key, rank, other, -neg_similarity


@pytest.mark.parametrize(
    ("min_similarity", "effort"),
    [(0.5, {}), (0.3, {"bands": 1, "reach": 1, "block_size": 100}), (0, {"bands": 2})],
)
def test_neighbours_are_exact_regardless_of_tuning_parameters(
    spark, min_similarity, effort
):
    rng = random.Random(5)
    vocabulary = [f"tag {i}" for i in range(30)]
    tag_sets = {
        str(key): set(rng.sample(vocabulary, rng.randint(1, 14))) for key in range(900)
    }
    tag_sets |= {f"copy {key}": tag_sets[str(key % 3)] for key in range(20)}
    tag_sets |= {
        f"wide {key}": set(map(str, range(key, key + 300))) for key in range(8)
    }
    tag_sets["loner"] = {"unshared"}
    neighbours_df = nearest_titles(
        make_tags_df(spark, tag_sets), 5, min_similarity, **effort
    )
    assert sorted(neighbours_df.collect()) == sorted(
        find_exact_neighbours(tag_sets, 5, min_similarity)
    )


@pytest.mark.parametrize("edges_per_task", [1, 1000])
def test_connected_components_of_chain_star_and_isolated_node(
    spark, settings, edges_per_task
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain_nodes = [str(node) for node in random.Random(1).sample(range(1000), 120)]
    star_edges = [("😀", f"～{leaf}") for leaf in range(60)]
    edges = [*itertools.pairwise(chain_nodes), *star_edges, ("", "")]
    symmetric_edges = edges + [edge[::-1] for edge in edges]
    edges_df = spark.createDataFrame(symmetric_edges, "node string, other string")
    expected = [
        (node, min(component), len(component))
        for node, component in components(edges).items()
    ]
    assert sorted(connected_components(edges_df, edges_per_task).collect()) == sorted(
        expected
    )
