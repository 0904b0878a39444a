"""Tests for top-k inner product search, checked against brute-force scoring of all pairs."""

import math
import operator

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfline.llm import queries
from shelfline.llm.top_k import quantize, find_top_inner_products
from tests.llm import samples


def brute_force(vectors, query_stride, k):
    for query_id, query in sorted(dict(vectors).items()):
        if query_id % query_stride == 0:
            candidates = [
                (-sum(map(operator.mul, query, v)), n)
                for n, v in vectors
                if n != query_id
            ]
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], start=1):
                yield query_id, rank, vec_id, -neg_score


def search(df, query_stride, k, **options):
    matches_df = find_top_inner_products(
        df.filter(col("vec_id") % query_stride == 0), df, k, **options
    )
    return sorted(map(tuple, matches_df.collect()))


def test_returns_top_five_matches_for_every_fiftieth_embedding(spark):
    rows = samples.table_rows("embeddings", "sf0.1")
    vectors = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]]) for row in rows
    ]
    matches_df = queries.best_matches(spark, samples.data_folder("sf0.1"))
    assert [dtype for _, dtype in matches_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(map(tuple, matches_df.collect())) == list(brute_force(vectors, 50, 5))


@pytest.mark.parametrize("spread, scale", [(0.0, 1_000), (1.5, 6), (0.1, 10**9)])
def test_pruning_is_exact_for_equal_varied_and_large_norms(spark, spread, scale):
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(900, 3))
    scale_factors = (
        scale * rng.lognormal(0, spread, 900) / np.linalg.norm(directions, axis=1)
    )
    vectors = list(
        enumerate((directions * scale_factors[:, None]).astype(int).tolist())
    )
    df = samples.make_embeddings(spark, vectors, "bigint")
    actual = search(df, 7, 3, bucket_size=32, shard_size=200, block_size=50)
    assert actual == list(brute_force(vectors, 7, 3))


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [0.0, 0.0]),
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [-1.0, 2.0]),
    ]
    valid_rows += [(-4, [1.0]), (5, []), (7, [1.0, -0.001, 9.0])]
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [3e38, 1.0]]
    rows = (
        valid_rows + list(enumerate(invalid_vectors, start=10)) + [(None, [5.0, 5.0])]
    )
    df = samples.make_embeddings(spark, rows).withColumn(
        "embedding", quantize(col("embedding"))
    )
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert search(df, 2, 10) == list(brute_force(vectors, 2, 10))


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])], [(1, [1, 2])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(samples.make_embeddings(spark, rows, "bigint"), 2, 5) == []
