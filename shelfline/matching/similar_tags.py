"""Exact nearest-neighbour search for titles, using the Jaccard similarity of their tag sets.

Identical tag sets are deduplicated first. The search then has two steps:

1. Sorting by MinHash signature places similar sets together (Bawa et al., "LSH Forest", 2005).
   Comparing a set with nearby ones gives a lower bound on the similarity of its true neighbours.
2. Prefix filtering: with tags ordered from rare to common, two sets can only meet that bound if
   their prefixes share a tag (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007).
   All such sets are compared.

The first step only prunes candidates and never changes the result. The second is quadratic in the
number of sets that share a prefix tag, so hot tags are split into blocks across many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfline.functions.evaluation import prevent_pushdown
from shelfline.operators.skew import join_skewed, ensure_parallelism
from shelfline.workspace import materialize

_TAGS_PER_BATCH = 2048


def nearest_titles(
    tag_sets: DataFrame,
    top_n: int = 5,
    min_similarity: float = 0.5,
    bands: int = 40,
    reach: int = 8,
    block_size: int = 8192,
) -> DataFrame:
    """Return each title's ``top_n`` nearest neighbours that meet ``min_similarity``.

    Ties are broken by smallest id. The other arguments only affect performance: ``bands`` (the
    number of MinHash sort orders) and ``reach`` (the lookahead in each) control the work spent on
    lower bounds, and ``block_size`` is the approximate number of sets on each side of a block.
    """
    titles = materialize(tag_sets)
    # Keep one extra candidate, because a title may match itself.
    n_candidates = top_n + 1
    ids = col("first.manga_id")
    sets = _top_n_per_group(titles, "tags", ["manga_id"], n_candidates)
    sets = materialize(sets.select("tags", ids[0].alias("set_id"), ids.alias("ids")))

    lower_bounds = _similarity_lower_bounds(
        score_candidate_sets(sets, bands, reach), top_n, min_similarity
    )
    pairs = _closest_sets(sets, lower_bounds, top_n, min_similarity, block_size)
    pairs = pairs.union(sets.select("set_id", "set_id", lit(1.0)))
    members = sets.select(
        col("set_id").alias("other_id"), explode("ids").alias("neighbour_id")
    )
    matches = join_skewed(pairs, members, ["other_id"]).withColumn(
        "negated", -col("similarity")
    )
    top_matches = _top_n_per_group(
        matches, "set_id", ["negated", "neighbour_id"], n_candidates
    )

    neighbours = F.filter(
        "first", lambda candidate: candidate["neighbour_id"] != col("manga_id")
    )
    return (
        join_skewed(
            titles, sets.join(top_matches, "set_id").select("tags", "first"), ["tags"]
        )
        .select(
            "manga_id",
            posexplode(F.slice(neighbours, 1, top_n)).alias("index", "found"),
        )
        .select(
            "manga_id",
            (col("index") + 1).alias("neighbour_rank"),
            "found.neighbour_id",
            (-col("found.negated")).alias("similarity"),
        )
    )


def score_candidate_sets(sets: DataFrame, bands: int, reach: int) -> DataFrame:
    """Score each set against up to ``reach`` following sets in each band's signature order."""
    signature = sort_array(transform("tags", lambda tag: xxhash64("band", tag)))
    range_cols = ["band", "signature"]
    signatures = (
        ensure_parallelism(sets)
        .withColumn("band", explode(sequence(lit(1), lit(bands))))
        .select("set_id", "band", signature.alias("signature"))
        .repartitionByRange(*range_cols)
        .withColumn("stretch", spark_partition_id())
    )
    window = Window.partitionBy("stretch", "band").orderBy("signature")
    entry = struct("set_id", "signature")
    overlap = col("overlap")
    following = array(
        *(lead(entry, offset).over(window) for offset in range(1, reach + 1))
    )
    similarity = overlap / (F.size("signature") + F.size("other.signature") - overlap)
    return (
        signatures.withColumn("following", following)
        .withColumn("other", explode_outer("following"))
        .filter(col("other").isNotNull())
        .withColumn(
            "overlap",
            prevent_pushdown(F.size(array_intersect("signature", "other.signature"))),
        )
        .select(
            "set_id",
            col("other.set_id").alias("other_id"),
            similarity.alias("similarity"),
        )
    )


def _similarity_lower_bounds(
    scores: DataFrame, top_n: int, min_similarity: float
) -> DataFrame:
    """Return the similarity at rank ``top_n`` as ``floor``, for each set with enough matches."""
    matches = scores.filter(col("similarity") > min_similarity)
    symmetric_ids = stack(lit(2), "set_id", "other_id", "other_id", "set_id")
    pairs = matches.select(
        symmetric_ids.alias("set_id", "other_id"), "similarity"
    ).distinct()
    rank = row_number().over(Window.partitionBy("set_id").orderBy(desc("similarity")))
    nth_matches = pairs.withColumn("place", rank).filter(col("place") == top_n)
    return nth_matches.select("set_id", col("similarity").alias("floor"))


def _closest_sets(
    sets: DataFrame,
    lower_bounds: DataFrame,
    top_n: int,
    min_similarity: float,
    block_size: int,
) -> DataFrame:
    """Return scored pairs with each set's ``top_n`` best matches, and possibly some weaker ones.

    A block only counts shared tags from its own tag onwards. That is exact for a pair's rarest
    shared tag and an underestimate elsewhere, so the maximum is the correct similarity and no true
    neighbour is displaced.
    """
    ordered_sets = _order_tags_by_frequency(sets).join(lower_bounds, "set_id", "left")
    ordered_sets = materialize(ordered_sets.fillna(min_similarity, "floor"))
    blocks = _build_blocks(ordered_sets, min_similarity, block_size)
    id_type = sets.schema["set_id"].dataType.simpleString()
    schema = f"set_id {id_type}, other_id {id_type}, similarity double"

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block, top_n)

    # Blocks are small in bytes but expensive to process, so AQE must not coalesce their partitions.
    spark = sets.sparkSession
    block_key = ["tag", "probe_part", "member_part"]
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        blocks.repartition(n_partitions, *block_key)
        .groupBy(block_key)
        .applyInArrow(search, schema)
    )
    if min_similarity <= 0:
        # Disjoint sets also qualify. They all tie at zero, so only the smallest ids are needed.
        min_ids = (
            sets.select(col("set_id").alias("other_id"))
            .orderBy("other_id")
            .limit(top_n + 1)
        )
        fallback_pairs = (
            sets.select("set_id").crossJoin(min_ids).filter("set_id != other_id")
        )
        pairs = pairs.union(fallback_pairs.withColumn("similarity", lit(0.0)))
    return pairs.groupBy("set_id", "other_id").agg(
        F.max("similarity").alias("similarity")
    )


def _order_tags_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's ``tags`` by the number of sets that contain them, rarest first."""
    set_tags = sets.select("set_id", explode("tags").alias("tag"))
    tags_with_counts = join_skewed(set_tags, set_tags.groupBy("tag").count(), ["tag"])
    sorted_tags = sort_array(collect_list(struct("count", "tag")))
    return tags_with_counts.groupBy("set_id").agg(sorted_tags["tag"].alias("tags"))


def _build_blocks(
    ordered_sets: DataFrame, min_similarity: float, block_size: int
) -> DataFrame:
    """Block sets by prefix ``tag``, with their ``size`` and the suffix from that tag as ``rest``.

    Probe rows have a ``floor`` and are matched against member rows, whose ``floor`` is null. Each
    probe-member pair of a tag falls in exactly one (``probe_part``, ``member_part``) block.
    """
    size, position = F.size("tags"), col("place")
    upper_bound = (size - position) / size
    prefixes = ordered_sets.select("*", posexplode("tags").alias("place", "tag"))
    prefixes = prefixes.filter(upper_bound >= min_similarity).select(
        "tag",
        "set_id",
        size.alias("size"),
        F.slice("tags", position + 1, size).alias("rest"),
        when(upper_bound >= col("floor"), col("floor")).alias("floor"),
    )
    count_exprs = count("floor").alias("probes"), count("*").alias("members")
    tag_counts = (
        prefixes.groupBy("tag").agg(*count_exprs).filter("probes > 0 AND members > 1")
    )
    prefixes = join_skewed(prefixes, tag_counts, ["tag"])

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_parts, n_other_parts = (
            ceil(col(f"{s}s") / block_size) for s in (side, other_side)
        )
        return (
            df.withColumn(f"{side}_part", pmod(xxhash64("set_id"), n_parts))
            .withColumn(
                f"{other_side}_part", explode(sequence(lit(0), n_other_parts - 1))
            )
            .drop("probes", "members")
        )

    probes = salt_and_replicate(
        prefixes.filter(col("floor").isNotNull()), "probe", "member"
    )
    members = salt_and_replicate(prefixes.drop("floor"), "member", "probe")
    return probes.unionByName(members, allowMissingColumns=True)


def _search_block(block: pa.Table, top_n: int) -> pa.Table:
    """Return each probe's ``top_n`` members that meet its ``floor``. The smallest id wins ties."""
    block = block.sort_by("set_id")
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for probe, member, similarity in _iter_similar_rows(block):
        order = np.lexsort((member, -similarity, probe))
        top_idx = order[
            np.arange(len(order)) - probe[order].searchsorted(probe[order]) < top_n
        ]
        matches.append((probe[top_idx], member[top_idx], similarity[top_idx]))
    probe, member, similarity = map(np.concatenate, zip(*matches, strict=True))
    columns = [block["set_id"].take(probe), block["set_id"].take(member), similarity]
    return pa.table(columns, names=["set_id", "other_id", "similarity"])


def _iter_similar_rows(
    block: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the probe indices, member indices and similarities of each probe batch's matches."""
    suffixes = block["rest"].combine_chunks()
    tags = suffixes.flatten().dictionary_encode()
    codes = tags.indices.to_numpy()
    lengths = suffixes.value_lengths().to_numpy()
    sizes = block["size"].to_numpy()
    bounds = block["floor"].to_numpy()
    ids = block["set_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    offsets = np.cumsum(lengths) - lengths
    is_member = np.isnan(bounds)
    for probes in _batches(lengths, sizes, bounds):
        length = lengths[probes[0]]
        size = sizes[probes[0]]
        max_overlap = np.minimum(lengths, length)
        is_candidate = is_member & (
            max_overlap / (size + sizes - max_overlap) >= bounds[probes].min()
        )
        members = np.flatnonzero(is_candidate)
        if not len(members):
            continue
        # Tag-by-member incidence matrix: one row per probe tag, and a last row for all other tags.
        probe_codes = codes[offsets[probes, None] + np.arange(length)]
        unique_codes, tag_rows = np.unique(probe_codes, return_inverse=True)
        code_to_row = np.full(len(tags.dictionary), len(unique_codes))
        code_to_row[unique_codes] = np.arange(len(unique_codes))
        incidence = np.zeros(
            (len(unique_codes) + 1, len(members)), np.min_scalar_type(size)
        )
        member_cols = np.arange(len(members)).repeat(lengths[members])
        incidence[code_to_row[codes[is_candidate.repeat(lengths)]], member_cols] = 1
        overlaps = np.zeros((len(probes), len(members)), incidence.dtype)
        for row_idx in tag_rows.reshape(-1, length).T:
            overlaps += incidence[row_idx]
        pair_idx = np.flatnonzero(
            overlaps >= (bounds[probes, None] * size).astype(incidence.dtype)
        )
        probe = probes[pair_idx // len(members)]
        member = members[pair_idx % len(members)]
        overlap = overlaps.ravel()[pair_idx]
        similarity = overlap / (size + sizes[member] - overlap)
        is_match = (similarity >= bounds[probe]) & (ids[probe] != ids[member])
        yield probe[is_match], member[is_match], similarity[is_match]


def _batches(
    lengths: np.ndarray, sizes: np.ndarray, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield probe indices in batches of equal suffix length and set size, sorted by lower bound."""
    order = np.lexsort((bounds, sizes, lengths))
    order = order[~np.isnan(bounds[order])]
    split_points = np.flatnonzero(np.diff(lengths[order]) | np.diff(sizes[order])) + 1
    for group in filter(len, np.split(order, split_points)):
        batch_size = max(1, _TAGS_PER_BATCH // lengths[group[0]])
        yield from np.split(group, range(batch_size, len(group), batch_size))


def _top_n_per_group(df: DataFrame, key: str, order_by: list[str], n: int) -> DataFrame:
    """Collect each group's top ``n`` rows into ``first``. Spark limits groups before shuffling."""
    rank = row_number().over(Window.partitionBy(key).orderBy(order_by))
    top_rows = df.withColumn("place", rank).filter(col("place") <= n)
    return top_rows.groupBy(key).agg(
        sort_array(collect_list(struct(order_by))).alias("first")
    )
