"""Tests for sequence packing, checked against the tokenizers library and brute-force subset sum."""

import itertools
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfline.llm import packing, queries
from shelfline.llm.vocabularies import JsonVocabulary, resolve_tokenizer_path
from tests.llm import samples

TOKENIZER_PATH = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODE = JsonVocabulary.read(TOKENIZER_PATH).encoder()


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [
            *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(token_ids), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def sequence_sizes(chunks, capacity):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sizes = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sizes[chunk.sequence_id]
        sizes[chunk.sequence_id] += chunk.length
    assert sorted(sizes) == list(range(len(sizes))) and max(sizes.values()) <= capacity
    return sizes


def test_packs_entire_corpus_with_little_padding(spark):
    chunks = queries.packed_pieces(spark, samples.data_folder()).collect()
    rows = [(row["doc_id"], row["text"]) for row in samples.table_rows("documents")]
    actual = [(c.doc_id, c.start, c.length, c.doc_tokens, c.ids_crc32) for c in chunks]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_pieces(rows, 1024)
    ]
    assert sorted(actual) == sorted(expected)
    sizes = sequence_sizes(chunks, 1024)
    assert sum(sizes.values()) > 0.995 * 1024 * len(sizes)


def test_edge_cases_and_skewed_lengths_round_trip_through_sequences(spark):
    rows = samples.edge_case_texts() + [
        (100 + n, "the same few words") for n in range(300)
    ]
    chunks_df = packing.tokenize_and_chunk(
        samples.make_documents(spark, rows), TOKENIZER_PATH, capacity=100
    )
    packed_df = packing.pack_chunks(chunks_df, capacity=100, pieces_per_sort=40)
    chunks = packed_df.collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected_pieces(rows, 100))
    sizes = sequence_sizes(chunks, 100)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 100).collect()
    }
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
    for sequence_id, size in sizes.items():
        padding = 0 if size.bit_count() == 1 else 100 - size
        assert sequences[sequence_id].ids[4 * size :] == bytes(4 * padding)


def test_empty_input_yields_no_chunks(spark):
    assert packing.pack_chunks(
        packing.tokenize_and_chunk(samples.make_documents(spark, []), TOKENIZER_PATH)
    ).isEmpty()


def test_rejects_chunk_exceeding_sequence_capacity(spark):
    chunks_df = packing.tokenize_and_chunk(
        samples.make_documents(spark, [(1, "a b c d e")]), TOKENIZER_PATH
    )
    with pytest.raises(ValueError, match="length from 1 to 4"):
        packing.pack_chunks(chunks_df, capacity=4)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 4), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_solution_is_optimal(counts, capacity):
    choices = itertools.product(
        *(range(0, n * count + 1, n) for n, count in counts.items())
    )
    subset = packing.solve_subset_sum(counts, capacity)
    assert all(count <= counts[length] for length, count in subset.items())
    best_total = max(total for total in map(sum, choices) if total <= capacity)
    assert sum(length * count for length, count in subset.items()) == best_total


def test_plan_size_stays_bounded_for_large_corpus():
    counts = {length: 10**12 // (length + 50) for length in range(1, 1025)}
    plan = list(packing.plan_sequences(counts, 1024))
    packed_counts = Counter()
    for pattern, repeats in plan:
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == counts and len(plan) < 2_000


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=8) | st.sampled_from([" ", "\n", "'s", "<|endoftext|>", "the"])
    )
)
def test_fast_encoder_matches_reference_tokenizer(parts):
    text = "".join(parts)
    assert (
        ENCODE(text).tolist()
        == REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("run", [" ", "a"])
def test_encodes_very_long_character_runs(run):
    text = f"x{run * 1_100_000}y"
    assert (
        ENCODE(text).tolist()
        == REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
    )


def test_other_vocabularies_fall_back_to_tokenizers_library():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Mixed CASE,  and spaces"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert JsonVocabulary.read(path).encoder()(text).tolist() == expected
