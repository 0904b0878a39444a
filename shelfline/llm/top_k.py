"""Exact top-k inner products by norm-bucketed retrieval (Teflioudi et al., "LEMP", 2015).

The highest-norm vectors set each query's initial threshold. Spark groups candidates into bands of
similar norm and routes each query block only to bands whose maximum norm can meet its thresholds.
Each task splits its shard of a band into buckets by descending norm. Within a bucket, a query's
threshold becomes a minimum cosine similarity: above 1 the bucket is skipped, a high value prunes by
coordinates and a low value by norm. Remaining pairs are verified with exact integer arithmetic.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    forall,
    lit,
    log2,
    pmod,
    row_number,
    sqrt,
    transform,
    when,
    xxhash64,
)

from shelfline.llm.arrays import Batches, expand_ranges, longest, iter_slices, to_matrix
from shelfline.llm.frames import explode_range, checkpoint_to_storage, hash_uniform
from shelfline.llm.vectors import cogroup_by_cell, is_finite
from shelfline.workspace import empty_dataframe

_NO_THRESHOLD = np.iinfo(np.int64).min
_MAX_NORM = 2.0**31.4
# Norms below _MAX_NORM give at most 126 bands, plus one for zero vectors.
_BANDS_PER_DOUBLING = 4
# Well above the relative error of a floating-point product, so pruning never drops a true match.
_TOLERANCE = 1e-9
_COORDINATE_COSINE = 0.95
_FOCUS_COORDINATES = 4
_QUERIES_PER_BATCH = 256
_PRODUCTS_PER_BATCH = 16_384
_EXTRA_SAMPLES = 100
_RANKED_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_CELL_KEYS = ["band", "shard", "block"]

Pairs = tuple[np.ndarray, np.ndarray]


def quantize(vector: Column, scale: float = 256.0) -> Column:
    """Return floor(scale * x) per component, or null if any is non-finite or too large to square."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_valid = is_finite(vector) & forall(scaled, lambda x: F.abs(x) < _MAX_NORM)
    return when(is_valid, transform(scaled, lambda x: floor(x)))


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bucket_size: int = 2_048,
    shard_size: int = 16_384,
    block_size: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``embedding``. Candidates with the query's id are
    excluded, and ties go to the smaller id. Vectors with fewer dimensions are zero-padded.
    Rows with a null id, vector or component are dropped, as are vectors whose norm could overflow
    a 64-bit score. Duplicate candidates are ranked separately; queries are deduplicated by id,
    keeping the lexicographically greatest embedding.
    """
    candidates = _assign_norm_bands(candidates)
    aggregations = count("*").alias("size"), F.max("norm").alias("longest")
    bands = sorted(
        candidates.groupBy("band").agg(*aggregations).collect(), reverse=True
    )
    if not bands:
        return empty_dataframe(queries.sparkSession, _RANKED_SCHEMA)
    unique_queries = (
        _with_valid_norm(queries)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    sample = _sample_high_norm_candidates(candidates, bands, bucket_size)
    queries = checkpoint_to_storage(
        _with_initial_threshold(_with_valid_norm(unique_queries), sample, k)
    )
    num_blocks = queries.count() // block_size + 1

    def lookup_by_band(band: Column, get_value: Callable[[Row], float]) -> Column:
        entries = (lit(item) for row in bands for item in (row.band, get_value(row)))
        return create_map(*entries)[band]

    def can_meet_threshold(band: Column) -> Column:
        upper_bound = col("norm") * lookup_by_band(band, lambda row: row.longest)
        return upper_bound * (1 + _TOLERANCE) >= col("threshold")

    num_shards = lookup_by_band(
        col("band"), lambda row: math.ceil(row.size / shard_size)
    )
    query_blocks = (
        queries.withColumn(
            "band", explode(F.filter(lit([b.band for b in bands]), can_meet_threshold))
        )
        .withColumn("shard", explode_range(num_shards))
        .withColumn("block", pmod(xxhash64("vec_id"), num_blocks))
    )
    probed_bands = [
        row.band for row in query_blocks.select("band").distinct().collect()
    ]
    candidate_shards = candidates.filter(col("band").isin(probed_bands)).withColumns(
        {
            "shard": floor(col("lot") * num_shards),
            "block": explode_range(lit(num_blocks)),
        }
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        top_k = _Search(block, block["threshold"].to_numpy(), shard, k).run(bucket_size)
        query_ids = block["vec_id"].take(top_k.query)
        return pa.table(
            {"query_id": query_ids, "vec_id": top_k.vec_id, "score": top_k.score}
        )

    matches = cogroup_by_cell(
        query_blocks,
        candidate_shards,
        _CELL_KEYS,
        search_shard,
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _with_valid_norm(vectors: DataFrame) -> DataFrame:
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<bigint>")
    )
    return typed.withColumn("norm", norm).dropna().filter(col("norm") < _MAX_NORM)


def _assign_norm_bands(candidates: DataFrame) -> DataFrame:
    """Checkpoint the valid candidates and add ``band`` and ``lot``, a uniform salt from 0 to 1.

    The salt hashes the row's position in the checkpoint, so even identical rows spread evenly.
    """
    band = coalesce(floor(log2("norm") * _BANDS_PER_DOUBLING).cast("int"), lit(-1))
    salt = hash_uniform(0, "_metadata.file_path", "_metadata.row_index")
    return checkpoint_to_storage(_with_valid_norm(candidates)).withColumns(
        {"band": band, "lot": salt}
    )


def _sample_high_norm_candidates(
    candidates: DataFrame, bands: list[Row], sample_size: int
) -> pa.Table:
    """Sample up to ``sample_size`` candidates from the top ``bands``, given in descending order."""
    remaining = sample_size
    for band in bands:
        if band.size >= remaining:
            break
        remaining -= band.size
    is_sampled = (col("band") == band.band) & (
        col("lot") * band.size < sample_size + _EXTRA_SAMPLES
    )
    sampled = candidates.filter((col("band") > band.band) | is_sampled)
    return sampled.orderBy(desc("norm")).limit(sample_size).toArrow()


def _with_initial_threshold(queries: DataFrame, sample: pa.Table, k: int) -> DataFrame:
    """Add each query's ``threshold``: its k-th highest score among the candidates in ``sample``."""

    def add_threshold(batches: Batches) -> Batches:
        for batch in batches:
            search = _Search(batch, np.full(len(batch), _NO_THRESHOLD), sample, k)
            yield batch.append_column(
                "threshold", pa.array(search.run(len(sample)).thresholds)
            )

    schema = "vec_id bigint, embedding array<bigint>, norm double, threshold bigint"
    return queries.mapInArrow(add_threshold, schema)


class _Search:
    """Search state for one query block: the running top-k matches and per-query thresholds."""

    def __init__(
        self, queries: pa.Table, thresholds: np.ndarray, candidates: pa.Table, k: int
    ):
        self.candidates = candidates.sort_by([("norm", "descending")])
        self.k = k
        self.width = longest(queries["embedding"], candidates["embedding"])
        self.queries = _Vectors(queries, self.width)
        self.thresholds = thresholds.copy()
        self.query = self.vec_id = self.score = np.zeros(0, np.int64)

    def run(self, bucket_size: int) -> "_Search":
        for bucket_slice in iter_slices(len(self.candidates), bucket_size):
            bucket = _Vectors(self.candidates[bucket_slice], self.width)
            for query_idx, candidate_idx in self._unpruned(bucket):
                self._verify(bucket, query_idx, candidate_idx)
        return self

    def _unpruned(self, bucket: "_Vectors") -> Iterator[Pairs]:
        upper_bounds = np.maximum(self.queries.norms * bucket.norms[0], 0.5)
        min_cosines = self.thresholds / upper_bounds - _TOLERANCE
        by_coordinates = np.flatnonzero(
            (min_cosines >= _COORDINATE_COSINE) & (min_cosines <= 1)
        )
        by_length = np.argsort(min_cosines)[
            : np.count_nonzero(min_cosines < _COORDINATE_COSINE)
        ]
        for batch in iter_slices(len(by_coordinates), _QUERIES_PER_BATCH):
            query_idx = by_coordinates[batch]
            yield self._prune_by_coordinates(
                bucket, query_idx, min_cosines[query_idx, None]
            )
        for batch in iter_slices(len(by_length), _QUERIES_PER_BATCH):
            yield self._prune_by_length(
                bucket, by_length[batch], min_cosines[by_length[batch.start]]
            )

    def _prune_by_length(
        self, bucket: "_Vectors", query_idx: np.ndarray, min_cosine: float
    ) -> Pairs:
        """Take the bucket prefix with large enough norms and filter it by floating-point score."""
        prefix = bucket.floats[
            : np.count_nonzero(bucket.norms >= min_cosine * bucket.norms[0])
        ]
        products = self.queries.floats[query_idx] @ prefix.T
        products[self.queries.ids[query_idx, None] == bucket.ids[: len(prefix)]] = (
            -np.inf
        )
        min_scores = self.thresholds[query_idx].astype(np.float64)
        if len(prefix) >= self.k:
            min_scores = np.maximum(
                min_scores, np.partition(products, -self.k, axis=1)[:, -self.k]
            )
        error_bounds = _TOLERANCE * self.queries.norms[query_idx] * bucket.norms[0]
        rows, candidate_idx = np.nonzero(
            products >= (min_scores - error_bounds)[:, None]
        )
        return query_idx[rows], candidate_idx

    def _prune_by_coordinates(
        self, bucket: "_Vectors", query_idx: np.ndarray, min_cosines: np.ndarray
    ) -> Pairs:
        """Prune by coordinate bounds derived from the triangle inequality on angles to an axis."""
        directions = self.queries.directions[query_idx]
        focus_axes = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
        axis_angles = np.arccos(np.take_along_axis(directions, focus_axes, 1))
        max_angles = np.arccos(min_cosines)
        low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _TOLERANCE
        high = np.cos(np.maximum(axis_angles - max_angles, 0)) + _TOLERANCE
        pairs = []
        for axis in np.unique(focus_axes[:, 0]):
            rows = np.flatnonzero(focus_axes[:, 0] == axis)
            order = np.argsort(bucket.directions[:, axis])
            values = bucket.directions[order, axis]
            bounds = values.searchsorted(low[rows, 0]), values.searchsorted(
                high[rows, 0], "right"
            )
            range_idx, positions = expand_ranges(*bounds)
            pairs.append((rows[range_idx], order[positions]))
        rows, candidate_idx = map(np.concatenate, zip(*pairs, strict=True))
        values = bucket.directions[candidate_idx[:, None], focus_axes[rows]]
        is_feasible = ((values >= low[rows]) & (values <= high[rows])).all(axis=1)
        return query_idx[rows[is_feasible]], candidate_idx[is_feasible]

    def _verify(
        self, bucket: "_Vectors", query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> None:
        scores = np.zeros(len(query_idx), np.int64)
        for batch in iter_slices(len(query_idx), _PRODUCTS_PER_BATCH):
            operands = (
                self.queries.integers[query_idx[batch]],
                bucket.integers[candidate_idx[batch]],
            )
            scores[batch] = np.einsum("ij,ij->i", *operands)
        ids = bucket.ids[candidate_idx]
        is_match = (scores >= self.thresholds[query_idx]) & (
            ids != self.queries.ids[query_idx]
        )
        query = np.concatenate([self.query, query_idx[is_match]])
        vec_id = np.concatenate([self.vec_id, ids[is_match]])
        score = np.concatenate([self.score, scores[is_match]])
        order = np.lexsort((vec_id, -score, query))
        ranks = np.arange(1, len(order) + 1) - query[order].searchsorted(query[order])
        top_k_idx = order[ranks <= self.k]
        kth_idx = order[ranks == self.k]
        self.query, self.vec_id, self.score = (
            query[top_k_idx],
            vec_id[top_k_idx],
            score[top_k_idx],
        )
        self.thresholds[query[kth_idx]] = score[kth_idx]


class _Vectors:
    def __init__(self, rows: pa.Table, width: int):
        self.ids = rows["vec_id"].to_numpy()
        self.norms = rows["norm"].to_numpy()
        self.integers = to_matrix(rows["embedding"], width, np.int64)
        self.floats = self.integers.astype(np.float64)
        self.directions = np.clip(
            self.floats / np.maximum(self.norms, 1)[:, None], -1, 1
        )
