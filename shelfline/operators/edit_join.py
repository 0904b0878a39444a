"""Exact self-join of strings on edit distance.

If a string is split into k + 1 segments, k edits must leave one segment intact and near its
original position (Li et al., "Pass-Join", 2011). Strings are therefore bucketed by segment.
Oversized buckets, such as that of a numbered series, are not compared pairwise: the parts common to
all their strings are removed, and the bucket is split again on the remainder (``rest``).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    split,
    substr,
    when,
    xxhash64,
    zip_with,
)

from shelfline.operators.skew import join_skewed
from shelfline.workspace import materialize


def edit_distance_self_join(
    df: DataFrame, max_edits: int = 2, max_bucket_size: int = 64
) -> DataFrame:
    """Find all pairs of distinct ``text`` values that are 1 to ``max_edits`` edits apart.

    Returns ``text_a``, ``text_b`` and their ``distance``, with ``text_a < text_b``. Buckets above
    ``max_bucket_size`` are split rather than compared pairwise; this only affects performance.
    """
    # Index each string under every length reachable by deletions; ``surplus`` is the difference.
    entries = df.select(
        "text", explode(sequence(lit(0), lit(max_edits))).alias("surplus")
    ).withColumns(
        {
            "rest": col("text"),
            "bucket": xxhash64(F.length("text") - col("surplus")),
            "is_anchor": col("surplus") == 0,
        }
    )
    candidates = []
    while True:
        bucketed = materialize(
            _flag_oversized_buckets(
                _split_buckets(entries, max_edits), max_edits, max_bucket_size
            )
        )
        candidates.append(
            _candidate_pairs(bucketed.filter(~col("is_crowded")), max_edits)
        )
        oversized = bucketed.filter("is_crowded").drop("is_crowded")
        if oversized.isEmpty():
            break
        entries = _trim_common_affixes(oversized.distinct())
    distance = levenshtein("text_a", "text_b", max_edits)
    scored_pairs = reduce(DataFrame.union, candidates).withColumn("distance", distance)
    return scored_pairs.filter(col("distance") > 0).distinct()


def _split_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one bucket per segment and per shift that the edits allow.

    Anchors are entries that have never been shifted. For any matching pair, the shorter string is
    an anchor in a bucket that also contains the other. A ``rest`` too short to split is unchanged.
    """
    length_diff = col("surplus")
    index = col("index")
    shift = col("shift")
    length = F.length("rest") - length_diff
    remaining_edits = max_edits - index
    can_split = length > max_edits
    start, end = (
        floor(length * boundary / (max_edits + 1)) for boundary in (index, index + 1)
    )
    position = start + shift + 1
    width = when(can_split, end - start).otherwise(0)
    shifts = sequence(
        greatest(-index, length_diff - remaining_edits),
        least(index, length_diff + remaining_edits),
    )
    return (
        entries.withColumn(
            "index", explode(sequence(lit(0), when(can_split, max_edits).otherwise(0)))
        )
        .withColumn("shift", explode(shifts))
        .select(
            "text",
            "surplus",
            overlay("rest", lit(""), position, width).alias("rest"),
            xxhash64("bucket", index, substr("rest", position, width)).alias("bucket"),
            (col("is_anchor") & (shift == 0)).alias("is_anchor"),
        )
    )


def _flag_oversized_buckets(
    entries: DataFrame, max_edits: int, max_bucket_size: int
) -> DataFrame:
    """Drop buckets that cannot produce a pair and flag those to split with ``is_crowded``."""
    n_anchors = count_if("is_anchor")
    can_split = F.min(F.length("rest") - col("surplus")) > max_edits
    buckets = entries.groupBy("bucket").agg(
        ((n_anchors > 0) & (count("*") > 1)).alias("can_pair"),
        ((n_anchors > max_bucket_size) & can_split).alias("is_crowded"),
    )
    return join_skewed(entries, buckets.filter("can_pair").drop("can_pair"), ["bucket"])


def _trim_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``, preserving edit distances."""
    affixes = entries.groupBy("bucket").agg(
        _common_prefix_length(col("rest")).alias("head"),
        _common_prefix_length(reverse("rest")).alias("tail"),
    )
    prefix_len = col("head")
    suffix_len = col("tail")
    trimmed = substr(
        "rest",
        prefix_len + 1,
        greatest(F.length("rest") - prefix_len - suffix_len, "surplus"),
    )
    return (
        join_skewed(entries, affixes, ["bucket"])
        .withColumn("rest", trimmed)
        .drop("head", "tail")
    )


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate expression for the length of a group's longest common prefix."""
    min_chars = split(F.min(text), "")
    max_chars = split(F.max(text), "")
    char_matches = zip_with(
        min_chars, max_chars, lambda left, right: left.eqNullSafe(right)
    )
    return array_position(array_append(char_matches, False), False) - 1


def _candidate_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    """Pair each anchor with the entries in its bucket whose ``rest`` is within ``max_edits``."""
    anchors = entries.filter("is_anchor").select(
        "bucket", col("text").alias("anchor"), col("rest").alias("anchor_rest")
    )
    # Equal-length strings match in both directions, so keep only one ordering.
    is_ordered = (col("surplus") > 0) | (col("anchor") < col("text"))
    is_candidate = is_ordered & (levenshtein("anchor_rest", "rest", max_edits) >= 0)
    pairs = join_skewed(entries, anchors, ["bucket"]).filter(is_candidate)
    return pairs.select(
        least("anchor", "text").alias("text_a"),
        greatest("anchor", "text").alias("text_b"),
    )
