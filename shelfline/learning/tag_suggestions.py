"""Tag recommendations based on tag co-occurrence across titles.

A candidate's score is the sum of its co-occurrence rates with the title's tags. Ties are broken by
popularity, so popular tags pad the list when the title's own tags yield too few candidates.

A tag set has a score for nearly every tag, far too many to shuffle. Instead, tag sets are hash
partitioned into blocks, each block is joined with its tags' top neighbours (co-occurring tags), and
each task emits only the top candidates. If the pruned neighbours could change a tag set's ranking,
it is rescored with more neighbours.
"""

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    md5,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfline.catalogue.tags import compute_tag_cooccurrence
from shelfline.learning.holdout import is_held_out
from shelfline.operators.skew import join_skewed, ensure_parallelism
from shelfline.workspace import materialize

# Pseudocount added to each tag's title count, so rare tags do not produce overconfident weights.
_SMOOTHING = 5
# A vote is one term of a score: one tag's weight for one neighbour, in one tag set.
_VOTES_PER_BLOCK = 8_000_000
_SETS_PER_BATCH = 128


def recommend_tags(tag_sets: DataFrame, top_k: int = 5, depth: int = 512) -> DataFrame:
    """Return ``top_k`` ``suggestions`` for each title, best first.

    For each held-out title, one tag is excluded from all computation and returned as
    ``hidden_tag`` for evaluation. Tag sets are deduplicated before scoring.

    ``depth`` is the initial number of neighbours per tag. It affects cost, never the result.
    """
    if depth < 1:
        raise ValueError("depth must be at least 1")
    holdout_tag = _select_holdout_tag()
    input_tags = array_except("tags", array("hidden_tag"))
    titles = materialize(
        tag_sets.withColumn("hidden_tag", holdout_tag).withColumn("tags", input_tags)
    )
    popularity = titles.select(explode("tags").alias("tag")).groupBy("tag").count()
    suggestions = _rank_suggestions(
        titles,
        _compute_cooccurrence_weights(titles),
        materialize(popularity),
        top_k,
        depth,
    )
    return suggestions.select("manga_id", "hidden_tag", "suggestions")


def _select_holdout_tag() -> Column:
    def build_sort_key(tag: Column) -> Column:
        return struct(md5(concat("manga_id", tag)), tag.alias("tag"))

    is_eligible = is_held_out(col("manga_id")) & (size("tags") > 1)
    return when(is_eligible, array_min(transform("tags", build_sort_key))["tag"])


def _compute_cooccurrence_weights(titles: DataFrame) -> DataFrame:
    """Compute the smoothed P(``tag`` | ``given``) in integer millionths, so that sums are exact."""

    def build_directed_pair(source: str, target: str) -> Column:
        probability = col("n_both") / (col(f"n_{source}") + _SMOOTHING)
        return struct(
            col(f"tag_{source}").alias("given"),
            col(f"tag_{target}").alias("tag"),
            (probability * 1_000_000).cast("int").alias("weight"),
        )

    directed_pairs = array(build_directed_pair("a", "b"), build_directed_pair("b", "a"))
    return compute_tag_cooccurrence(titles).select(inline(directed_pairs))


def _rank_suggestions(
    titles: DataFrame, weights: DataFrame, popularity: DataFrame, top_k: int, depth: int
) -> DataFrame:
    tag_sets = materialize(titles.select("tags").distinct())
    rank = row_number().over(Window.partitionBy("given").orderBy(desc("weight"), "tag"))
    neighbours = join_skewed(weights.filter(col("weight") > 0), popularity, ["tag"])
    scored = _score_candidates(
        tag_sets, materialize(neighbours.withColumn("place", rank)), top_k, depth
    )

    # A tag set needs at most the ``top_k`` most popular tags it does not have as fallbacks.
    max_set_size = tag_sets.agg(F.max(size("tags"))).first()[0] or 0
    popular_tags = popularity.orderBy(desc("count"), "tag").limit(max_set_size + top_k)
    sorted_tags = sort_array(collect_list(struct(-col("count"), "tag")))["tag"]
    fallback_tags = F.slice(
        popular_tags.agg(sorted_tags).scalar(), 1, size("tags") + top_k
    )
    padded_tags = F.slice(array_except(concat("best", fallback_tags), "tags"), 1, top_k)
    joined = join_skewed(
        titles, scored.select("tags", padded_tags.alias("best")), ["tags"], "left"
    )
    return joined.withColumn("suggestions", coalesce("best", array()))


def _score_candidates(
    tag_sets: DataFrame, neighbours: DataFrame, top_k: int, depth: int
) -> DataFrame:
    """Return up to ``top_k`` ``best`` tags per tag set, among those with a positive score."""
    max_depth = neighbours.agg(F.max("place")).first()[0] or 0
    final_results = []
    while True:
        scored = materialize(
            _score_candidates_in_blocks(
                tag_sets, neighbours, top_k, min(depth, max_depth)
            )
        )
        final_results.append(scored.filter("is_certain"))
        tag_sets = scored.filter(~col("is_certain")).select("tags")
        if depth >= max_depth or tag_sets.isEmpty():
            return functools.reduce(DataFrame.unionByName, final_results)
        depth *= 8


def _score_candidates_in_blocks(
    tag_sets: DataFrame, neighbours: DataFrame, top_k: int, depth: int
) -> DataFrame:
    """Rank each set's ``best`` tags using ``depth`` neighbours per tag.

    ``is_certain`` marks rankings that the pruned neighbours cannot change.
    """
    n_votes = depth * (tag_sets.agg(F.sum(size("tags"))).first()[0] or 0)
    parallelism = tag_sets.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil(n_votes / _VOTES_PER_BLOCK))
    block_id = pmod(xxhash64("tags"), n_blocks)
    is_within_depth = col("place") <= depth
    neighbour_lists = neighbours.filter(col("place") <= depth + 1).groupBy("given")
    neighbour_lists = neighbour_lists.agg(
        collect_list(when(is_within_depth, struct("tag", "count", "weight"))).alias(
            "strongest"
        ),
        F.max(when(is_within_depth, 0).otherwise(col("weight"))).alias("next_weight"),
    )
    block_sets = tag_sets.select(block_id.alias("block"), "tags")
    block_tags = tag_sets.select(
        block_id.alias("block"), explode("tags").alias("given")
    ).distinct()
    # Repartition explicitly: the join widens these few rows, and scoring is more expensive than
    # the block size suggests.
    block_neighbours = block_tags.repartition(n_blocks, "given").join(
        neighbour_lists, "given"
    )
    left, right = (
        side.repartition(n_blocks, "block").groupBy("block")
        for side in (block_sets, block_neighbours)
    )
    return left.cogroup(right).applyInArrow(
        lambda sets_table, neighbours_table: _score_block(
            sets_table, neighbours_table, top_k
        ),
        "tags array<string>, best array<string>, is_certain boolean",
    )


def _score_block(tag_sets: pa.Table, neighbour_lists: pa.Table, top_k: int) -> pa.Table:
    """Score and rank one block's candidates, which are integer-encoded in popularity order."""
    top_neighbours = neighbour_lists["strongest"].combine_chunks()
    tag, popularity, weight = top_neighbours.values.flatten()
    candidates = (
        pa.table({"tag": tag, "count": popularity})
        .group_by(["tag", "count"])
        .aggregate([])
    )
    vocabulary = candidates.sort_by([("count", "descending"), ("tag", "ascending")])[
        "tag"
    ].combine_chunks()
    encoded = pa.StructArray.from_arrays(
        [pc.index_in(tag, vocabulary), weight], ["tag", "weight"]
    )
    encoded_lists = pa.ListArray.from_arrays(top_neighbours.offsets, encoded)

    top_tags, is_certain = [], []
    for batch in tag_sets.to_batches(_SETS_PER_BATCH):
        input_tags = batch["tags"].flatten()
        set_ids = pc.list_parent_indices(batch["tags"]).to_numpy()
        list_idx = pc.index_in(input_tags, neighbour_lists["given"])
        next_weight = (
            neighbour_lists["next_weight"].take(list_idx).fill_null(0).to_numpy()
        )
        batch_neighbours = encoded_lists.take(list_idx)
        input_idx = pc.list_parent_indices(batch_neighbours).to_numpy()
        candidate_ids, weights = (
            column.to_numpy() for column in batch_neighbours.flatten().flatten()
        )

        # Each key packs the set id into the upper 32 bits and the candidate id into the lower 32.
        keys, key_idx = np.unique(
            set_ids[input_idx] << 32 | candidate_ids, return_inverse=True
        )
        scores = np.bincount(key_idx, weights)
        unseen_bound = np.bincount(set_ids, next_weight, len(batch))
        max_gain = unseen_bound[keys >> 32] - np.bincount(
            key_idx, next_weight[input_idx]
        )
        input_keys = (
            set_ids << 32
            | pc.index_in(input_tags, vocabulary).fill_null(len(vocabulary)).to_numpy()
        )
        order = np.lexsort((-scores, keys >> 32))
        order = order[~np.isin(keys, np.unique(input_keys), assume_unique=True)[order]]

        is_top_k, is_final = _select_top_candidates(
            keys[order] >> 32, scores[order], max_gain[order], unseen_bound, top_k
        )
        top_keys = keys[order][is_top_k]
        offsets = np.searchsorted(top_keys >> 32, np.arange(len(batch) + 1))
        top_tags.append(
            pa.ListArray.from_arrays(offsets, vocabulary.take(top_keys & 0xFFFFFFFF))
        )
        is_certain.append(is_final)
    top_tags = pa.chunked_array(top_tags, pa.list_(vocabulary.type))
    columns = [tag_sets["tags"], top_tags, pa.chunked_array(is_certain, pa.bool_())]
    return pa.table(columns, names=["tags", "best", "is_certain"])


def _select_top_candidates(
    set_ids: np.ndarray,
    scores: np.ndarray,
    max_gain: np.ndarray,
    unseen_bound: np.ndarray,
    top_k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the top-k candidates and a mask of the tag sets whose ranking is final.

    Candidates must be sorted by set and descending score. Pruned neighbours can add at most
    ``max_gain`` to a candidate's score, and give any other tag at most the set's ``unseen_bound``.
    """
    set_starts = np.searchsorted(set_ids, np.arange(len(unseen_bound)))[set_ids]
    rank = np.arange(len(set_ids)) - set_starts
    threshold = scores[set_starts + np.minimum(rank, top_k) - 1]
    kth_score = np.bincount(set_ids, scores * (rank == top_k - 1), len(unseen_bound))
    is_final = (unseen_bound == 0) | (unseen_bound < kth_score)
    is_final[
        set_ids[(rank > 0) & (max_gain > 0) & (scores + max_gain >= threshold)]
    ] = False
    return rank < top_k, is_final
