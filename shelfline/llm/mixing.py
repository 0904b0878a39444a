"""Mix sources to target weights by upsampling and downsampling whole documents.

Each source's sampling rate is its target divided by its size. A document is emitted floor(rate)
times, plus once more if its hash falls below the fractional part of the rate. Everything runs in
the JVM, and only global sums are collected to the driver, regardless of the number of sources.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from shelfline.llm.frames import (
    explode_range,
    checkpoint_to_storage,
    hash_uniform,
    sanitized_text,
)
from shelfline.operators.skew import broadcast_if_small, join_skewed, number_rows

Weights = Mapping[str | None, float] | Sequence[float]


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Null counts as 0."""
    return regexp_count(sanitized_text(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the mixed corpus, repeating each row as planned by ``plan_mix`` (same arguments)."""
    plan = plan_mix(documents, weights, **options)
    repeated = plan.select("document", explode(array_repeat(lit(0), "copies")))
    return repeated.select("document.*")


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
    draws: int = 32,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``document``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence
    assigned round-robin to the sources in code point order. The corpus's total ``size``, in words
    by default, is allocated to sources in proportion to their weights. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed to the other sources.

    Sampling variance can leave a small source far from its target, so each source is sampled with
    ``draws`` hash seeds and the closest result is kept. Use 1 for independent sampling.

    Null is treated as a separate source and sorts last. A source of size 0 has target 0 and no
    copies. Sampling hashes only ``seed``, ``doc_id`` and ``text``, so reruns are deterministic.
    Duplicate rows are counted separately and get the same sampling outcome.

    By default ``document`` is the whole row, which requires a second scan of ``documents``. If only
    a few small ``columns`` are requested, they are checkpointed with the sizes and the texts are
    read once.
    """
    size = coalesce(word_count() if size is None else size, lit(0)).alias("size")
    doc_hash = xxhash64("doc_id", "text").alias("lot")
    source_key = _source_key(col("source"))
    sized_docs = documents.select(
        struct(*(columns or ["*"])).alias("document"), source_key, size, doc_hash
    )
    sizes = checkpoint_to_storage(
        sized_docs if columns else sized_docs.drop("document")
    )
    source_totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = checkpoint_to_storage(_with_weights(source_totals, weights))
    max_target = col("source_size") * float(max_repeats)
    target = least(
        col("weight") * _compute_target_per_weight(sources, max_target), max_target
    )
    targets = sources.select("source_key", "source_size", target.alias("target"))
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))

    has_extra_copy = hash_uniform(seed, "lot", "draw") < rate - floor(rate)
    copies = (floor(rate) + has_extra_copy.cast("int")).cast("int").alias("copies")
    best_draws = checkpoint_to_storage(
        join_skewed(sizes, broadcast_if_small(targets), ["source_key"])
        .withColumn("draw", explode_range(lit(max(1, draws))))
        .groupBy(*targets.columns, "draw")
        .agg(F.abs(F.sum(col("size") * copies) - col("target")).alias("miss"))
        .groupBy(targets.columns)
        .agg(F.min(struct("miss", "draw"))["draw"].alias("draw"))
    )
    plan = join_skewed(
        sizes if columns else sized_docs, broadcast_if_small(best_draws), ["source_key"]
    )
    return plan.select("document", "size", "source_size", "target", copies)


def _source_key(source: Column) -> Column:
    """Build a non-null string join key that preserves source order, with nulls last."""
    return coalesce(concat(lit("+"), source.cast("string")), lit("-")).alias(
        "source_key"
    )


def _with_weights(source_totals: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("a mix needs at least one weight, and none below 0")
    weight_array = array(*(lit(float(value)) for value in values))
    if isinstance(weights, Mapping):
        keys = array(*(_source_key(lit(source)) for source in weights))
        weight = try_element_at(map_from_arrays(keys, weight_array), col("source_key"))
        return source_totals.withColumn("weight", coalesce(weight, lit(0.0)))
    partitioned = checkpoint_to_storage(source_totals).repartitionByRange("source_key")
    partitioned = checkpoint_to_storage(
        partitioned.withColumn("range", spark_partition_id())
    )
    ranked = number_rows(partitioned, [], ["range"], ["source_key"], "rank")
    return ranked.withColumn(
        "weight", weight_array[((col("rank") - 1) % len(values)).cast("int")]
    )


def _compute_target_per_weight(sources: DataFrame, max_target: Column) -> float:
    """Compute the target size per unit of weight, redistributing the excess of capped sources."""
    target_per_weight = 0.0
    while True:
        is_capped = col("weight") * target_per_weight >= max_target
        remaining_size, uncapped_weight = sources.agg(
            F.sum(col("source_size") - when(is_capped, max_target).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or remaining_size / uncapped_weight <= target_per_weight:
            return target_per_weight
        target_per_weight = remaining_size / uncapped_weight
