"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

A document is split only if it exceeds the sequence capacity. Planning needs only a corpus-wide
histogram of chunk lengths, which has at most ``capacity`` rows. The planner repeatedly picks the
multiset of remaining lengths that best fills a sequence (Gupta and Ho, 1999; seeded with the
longest chunk as in Fleszar and Hindi, 2002). Spark then ranks the chunks of each length and joins
them to the plan's slots.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    floor,
    from_json,
    lit,
    rpad,
    struct,
    when,
)

from shelfline.llm.arrays import Batches, iter_slices
from shelfline.llm.frames import checkpoint_to_storage, hash_uniform, sanitized_text
from shelfline.llm.vocabularies import JsonVocabulary
from shelfline.operators.skew import broadcast_if_small, number_rows

_CHUNKS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOTS_SCHEMA = (
    "slot_length bigint, first_rank bigint, end_rank bigint,"
    " first_sequence bigint, sequences bigint, first_offset bigint"
)
_CHUNKS_PER_BATCH = 1_000
_SPLITS_PER_TASK = 4
_ACCEPTED_SLACKS = (0, 2, 8)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` as little-endian
    unsigned 32-bit integers. A null or empty text produces one chunk containing only ``end_id``.
    Every row is treated as a document, including duplicates and rows with a null ``doc_id``.
    """
    vocabulary = JsonVocabulary.read(tokenizer_path)

    def tokenize_partition(batches: Batches) -> Batches:
        encode = vocabulary.encoder()
        end_token = np.array([end_id], "<u4")
        chunks = []
        for batch in batches:
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"], strict=True
            ):
                ids = np.concatenate([encode(text.as_py()), end_token], dtype="<u4")
                for part in iter_slices(len(ids), capacity):
                    length = part.stop - part.start
                    chunks.append(
                        (doc_id, part.start, length, len(ids), ids[part].tobytes())
                    )
                    if len(chunks) == _CHUNKS_PER_BATCH:
                        yield _build_chunk_batch(chunks)
                        chunks = []
        if chunks:
            yield _build_chunk_batch(chunks)

    texts = documents.select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _CHUNKS_SCHEMA)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 1024,
    key_columns: Sequence[str] = ("doc_id", "start", "doc_tokens"),
    pieces_per_sort: int = 20_000,
) -> DataFrame:
    """Assign each chunk a ``sequence_id``, contiguous from 0, and its ``offset`` in that sequence.

    ``length`` must be between 1 and ``capacity``; all other columns pass through. Chunks of equal
    length are assigned slots in order of a hash of ``key_columns``, so reruns are deterministic,
    and duplicates each get a slot. To limit skew, frequent lengths are ranked in buckets capped at
    roughly ``pieces_per_sort`` rows and at a fraction of a task's workload. Bucketing does not
    affect the result.
    """
    checkpointed = checkpoint_to_storage(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            "length",
            hash_uniform(0, *key_columns).alias("turn"),
        )
    )
    counts = dict(checkpointed.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    slots = chunks.sparkSession.createDataFrame(
        list(_iter_slots(counts, capacity)), _SLOTS_SCHEMA
    )

    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = min(
        pieces_per_sort, 1 + sum(counts.values()) // (_SPLITS_PER_TASK * num_partitions)
    )
    buckets_per_length = [
        1 + counts.get(length, 0) // bucket_size for length in range(capacity + 1)
    ]
    # Use a single JSON literal, since a list would create one literal expression per element.
    num_buckets = from_json(lit(str(buckets_per_length)), "array<bigint>")[
        col("length").cast("int")
    ]
    bucketed = checkpointed.withColumn("share", floor(col("turn") * num_buckets))
    ranked = number_rows(bucketed, ["length"], ["share"], ["turn"], "rank")

    rank, length = col("rank") - 1, col("length")
    in_slot = (
        (length == slots.slot_length)
        & (rank >= slots.first_rank)
        & (rank < slots.end_rank)
    )
    rank_in_slot = rank - col("first_rank")
    chunk_index = call_function("div", rank_in_slot, col("sequences"))
    return ranked.join(broadcast_if_small(slots), in_slot).select(
        "piece.*",
        (col("first_sequence") + rank_in_slot % col("sequences")).alias("sequence_id"),
        (col("first_offset") + chunk_index * length).alias("offset"),
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, chunk ``offsets`` and concatenated ``ids`` for each ``sequence_id``.

    The ids are padded to ``capacity``, unless the token count is a power of two.
    """
    chunks = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[dict, int]]:
    """Return packing patterns covering ``counts``, as (chunks per length, sequence count) pairs.

    Exact fits can consume short chunks that later sequences need more, so a plan that allows a few
    tokens of slack replaces the exact plan if it needs fewer sequences.
    """
    plans = (
        list(_iter_packing_patterns(counts, capacity, slack))
        for slack in _ACCEPTED_SLACKS
    )
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def _iter_packing_patterns(
    counts: Mapping[int, int], capacity: int, slack: int
) -> Iterator[tuple[dict, int]]:
    """Yield each packing pattern with its repeat count.

    A pattern remains the best choice until one of its lengths runs short, so it is repeated until
    then. The cost therefore depends on ``capacity`` rather than on the number of chunks.
    """
    remaining = dict(counts)
    while remaining := {length: count for length, count in remaining.items() if count}:
        longest = max(remaining)
        pattern = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest, slack
        )
        pattern[longest] = pattern.get(longest, 0) + 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
        yield pattern, repeats


def solve_subset_sum(
    counts: Mapping[int, int], capacity: int, slack: int = 0
) -> dict[int, int]:
    """Return the chunk counts per length that sum closest to ``capacity`` without exceeding it.

    Bit s of ``reachable`` is set if the lengths seen so far can sum to s. Long chunks are tried
    first and backtracking uses as few short ones as possible, saving them for later gaps.
    The search stops at the first length that leaves at most ``slack`` unused.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in sorted(
        (length for length in counts if length <= capacity), reverse=True
    ):
        if reachable >> max(1, capacity - slack):
            break
        steps.append((length, reachable))
        for _ in range(min(counts[length], capacity // length)):
            reachable |= (reachable << length) & capacity_mask
    total, subset = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            subset[length] = subset.get(length, 0) + 1
            total -= length
    return subset


def _iter_slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, mapping a rank range to sequences and offsets."""
    next_rank = dict.fromkeys(counts, 0)
    sequence_id = 0
    for pattern, repeats in plan_sequences(counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, sequence_id, repeats, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _build_chunk_batch(chunks: list[tuple]) -> pa.RecordBatch:
    *int_columns, ids = zip(*chunks, strict=True)
    columns = [
        *(pa.array(column, pa.int64()) for column in int_columns),
        pa.array(ids, pa.binary()),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
    )
