"""Exact substring deduplication across a corpus (Lee et al., 2022).

The suffix array is sparse and is never materialised on a single machine:

1. Anchors are selected in each distinct text, about one per 170 bytes (see ``suffix_sort``).
2. A suffix whose prefix (``lead``) occurs at no other anchor cannot match, so it is not shuffled.
3. The remaining suffixes are range-partitioned by prefix using sampled bounds. Each task splits its
   partition into buckets, sorts each with multikey quicksort and compares adjacent suffixes.
   Suffixes that share a prefix across a bucket boundary are carried over to the next bucket.
4. A prefix that is too frequent for one bucket is salted across several buckets, and possibly
   tasks. These buckets emit their distinct contexts, which are compared across buckets in another
   pass with longer prefixes.
"""

import functools

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    first,
    get,
    inline,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.functions.evaluation import evaluate_once
from shelfline.llm.arrays import Batches, iter_slices, rebatch_by_group
from shelfline.llm.frames import checkpoint_to_storage, text_bytes
from shelfline.llm.suffix_sort import find_anchors, find_duplicate_extents
from shelfline.operators.skew import join_skewed

_ANCHORED_SCHEMA = (
    "text_key binary, offset int,"
    " anchors array<struct<lead_hash: bigint, at: int, start: int, end: int>>,"
    " repeats array<struct<start: int, end: int>>, size int"
)
_MATCHES_SCHEMA = "text_key binary, start int, end int, content binary"
_FRAGMENT_KEYS = ["text_key", "offset"]
_TEXTS_PER_BATCH = 1_000


def remove_duplicate_substrings(
    documents: DataFrame, min_length: int = 400, bucket_size: int = 30_000
) -> DataFrame:
    """Add the removed byte ``spans`` (``start``, ``end``) of ``text`` and the ``kept`` bytes.

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs elsewhere in
    the input, in the same document or another. All occurrences are removed, and matches never cross
    document boundaries. Segments of ``kept`` may start or end inside a multi-byte character.

    Null text is treated as empty, and texts shorter than ``min_length`` are kept in full. Each row
    is a separate document regardless of its ID, so duplicate rows match each other and are emptied.
    """
    if min_length < 1 or bucket_size < 2:
        raise ValueError("min_length must be at least 1 and bucket_size at least 2")
    text_key = substring(unhex(sha2(text_bytes(), 256)), 1, 16).alias("text_key")
    texts = documents.select(
        text_key, lit(0).alias("offset"), text_bytes().alias("content")
    )
    duplicate_spans = _find_duplicate_spans(
        texts.where(length("content") >= min_length), min_length, bucket_size
    )
    merged_spans = checkpoint_to_storage(
        duplicate_spans.groupBy("text_key").agg(
            _merge_spans("start", "end").alias("spans")
        )
    )

    keyed_documents = documents.drop("spans").select(
        struct("*").alias("document"), text_key
    )
    annotated = join_skewed(keyed_documents, merged_spans, ["text_key"], "left").select(
        "document.*", coalesce("spans", array()).alias("spans")
    )
    return annotated.withColumn("kept", _remove_spans(text_bytes(), col("spans")))


def _find_duplicate_spans(
    fragments: DataFrame, min_length: int, bucket_size: int
) -> DataFrame:
    """Return possibly overlapping spans that cover the duplicate substrings in text fragments.

    A fragment is the ``content`` at an ``offset`` in the text identified by ``text_key``.
    """
    span_dfs = []
    prefix_length = max(1, min_length // 6)
    while True:
        fragment_anchors = checkpoint_to_storage(
            _compute_anchors(fragments, min_length, prefix_length)
        )
        suffixes = _find_shared_suffixes(fragments, fragment_anchors, bucket_size)
        matches = checkpoint_to_storage(
            _compare_in_buckets(suffixes, min_length, prefix_length, bucket_size)
        )
        span_dfs.append(fragment_anchors.select("text_key", inline("repeats")))
        span_dfs.append(matches.where(col("content").isNull()).drop("content"))
        pending_contexts = matches.where(col("content").isNotNull())
        fragments = pending_contexts.select(
            "text_key", col("start").alias("offset"), "content"
        )
        if fragments.isEmpty():
            return functools.reduce(DataFrame.unionByName, span_dfs)
        prefix_length = min_length - (min_length - prefix_length) // 5


def _compute_anchors(
    fragments: DataFrame, min_length: int, prefix_length: int
) -> DataFrame:
    """Return each distinct fragment's ``anchors`` and the ``repeats`` found without sorting."""
    schema = to_arrow_schema(StructType.fromDDL(_ANCHORED_SCHEMA))

    def extract_anchors(batches: Batches) -> Batches:
        for batch in batches:
            for batch_slice in iter_slices(len(batch), _TEXTS_PER_BATCH):
                *key_columns, contents = batch[batch_slice].columns
                results = (
                    find_anchors(content.as_py(), min_length, prefix_length)
                    for content in contents
                )
                columns = map(list, zip(*results, strict=True))
                yield pa.record_batch(
                    [*key_columns, *columns, pc.binary_length(contents)], schema
                )

    first_result = first(struct("anchors", "repeats", "size")).alias("found")
    distinct_fragments = fragments.mapInArrow(
        extract_anchors, _ANCHORED_SCHEMA
    ).groupBy(_FRAGMENT_KEYS)
    distinct_fragments = distinct_fragments.agg(
        first_result, count("*").alias("copies")
    )
    full_span = array(_span(lit(0), col("found.size")))
    duplicate_spans = when(col("copies") > 1, full_span).otherwise(col("found.repeats"))
    offset = col("offset")
    absolute_spans = transform(
        duplicate_spans, lambda span: _span(offset + span.start, offset + span.end)
    )
    return distinct_fragments.select(
        *_FRAGMENT_KEYS, "found.anchors", absolute_spans.alias("repeats")
    )


def _find_shared_suffixes(
    fragments: DataFrame, fragment_anchors: DataFrame, bucket_size: int
) -> DataFrame:
    """Return the ``suffix`` and the bytes ``before`` it for each anchor with a shared prefix."""
    anchors = fragment_anchors.select(*_FRAGMENT_KEYS, inline("anchors"))
    shared_prefixes = anchors.groupBy("lead_hash").count().where(col("count") > 1)
    num_buckets = ceil(col("count") / bucket_size).alias("buckets")
    candidates = join_skewed(anchors, shared_prefixes, ["lead_hash"]).groupBy(
        _FRAGMENT_KEYS
    )
    candidates = candidates.agg(
        collect_list(struct("at", "start", "end", num_buckets)).alias("anchors")
    )
    texts = fragments.dropDuplicates(_FRAGMENT_KEYS).join(
        checkpoint_to_storage(candidates), _FRAGMENT_KEYS
    )

    def extract_suffix(anchor: Column) -> Column:
        position = col("offset") + anchor.at
        return struct(
            position.alias("at"),
            substring("content", anchor.start + 1, anchor.at - anchor.start).alias(
                "before"
            ),
            substring("content", anchor.at + 1, anchor.end - anchor.at).alias("suffix"),
            pmod(xxhash64("text_key", position), anchor.buckets).alias("share"),
            (anchor.buckets > 1).alias("is_spread"),
        )

    return texts.select("text_key", inline(transform("anchors", extract_suffix)))


def _compare_in_buckets(
    suffixes: DataFrame, min_length: int, prefix_length: int, bucket_size: int
) -> DataFrame:
    """Return each bucket's duplicate spans (null ``content``) and contexts for the next pass."""
    schema = to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))

    def compare_suffixes(batches: Batches) -> Batches:
        for bucket in rebatch_by_group(batches, ["lead", "share"], bucket_size):
            left_extents, right_extents = find_duplicate_extents(
                bucket["before"], bucket["suffix"], min_length, prefix_length
            )
            positions = bucket["at"].to_numpy()
            columns = [
                bucket["text_key"],
                positions - left_extents,
                positions + right_extents,
                pa.nulls(len(bucket)),
            ]
            spans = pa.table(columns, names=schema.names).filter(right_extents > 0)
            for table in (
                spans,
                _deduplicate_contexts(bucket.filter(bucket["is_spread"])),
            ):
                yield from table.cast(schema).to_batches()

    prefix = substring("suffix", 1, prefix_length)
    partitioned = suffixes.repartitionByRange(prefix, "share")
    partitioned = partitioned.sortWithinPartitions(prefix, "share").withColumn(
        "lead", prefix
    )
    return partitioned.mapInArrow(compare_suffixes, _MATCHES_SCHEMA)


def _deduplicate_contexts(suffixes: pa.Table) -> pa.Table:
    """Keep the first occurrence of each context, ordered by ``text_key`` and ``start``.

    The other occurrences have already been marked as duplicates within the bucket.
    """
    before = suffixes["before"]
    after = suffixes["suffix"]
    contexts = pa.table(
        {
            "text_key": suffixes["text_key"],
            "start": pc.subtract(suffixes["at"], pc.binary_length(before)),
            "end": pc.add(suffixes["at"], pc.binary_length(after)),
            "content": pc.binary_join_element_wise(
                before, after, pa.scalar(b"", after.type)
            ),
        }
    ).sort_by([("text_key", "ascending"), ("start", "ascending")])
    return contexts.take(pc.index_in(contexts["content"].unique(), contexts["content"]))


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_spans(start: str, end: str) -> Column:
    """Return an aggregate expression that merges overlapping or adjacent spans.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds.starts, bounds.ends
        merged_starts = F.filter(
            starts, lambda pos, i: coalesce(pos > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(get(starts, i + 1) > pos, lit(True))
        )
        return zip_with(merged_starts, merged_ends, _span)

    starts, ends = (sort_array(collect_list(name)) for name in (start, end))
    return evaluate_once(
        struct(starts.alias("starts"), ends.alias("ends")), merge_intervals
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove sorted, disjoint spans from ``content``. String/binary casts preserve every byte."""
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, length(content))

    def extract_gaps(data: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: substring(data, start + 1, end - start)
        )

    return array_join(
        evaluate_once(content, extract_gaps).cast("array<string>"), ""
    ).cast("binary")
