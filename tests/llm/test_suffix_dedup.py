"""Tests for substring deduplication, checked against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import queries
from shelfline.llm.suffix_dedup import remove_duplicate_substrings
from shelfline.llm.suffix_sort import Strings, find_anchors, multikey_quicksort
from tests.llm import samples


def brute_force(rows, min_length):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]

    def hash_windows(text):
        return (
            hash(text[offset : offset + min_length])
            for offset in range(len(text) - min_length + 1)
        )

    counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for offset, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                duplicate_mask[offset : offset + min_length] = b"x" * min_length
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ), remaining


def assert_exact(spark, rows, min_length, **options):
    result_rows = remove_duplicate_substrings(
        samples.make_documents(spark, rows), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force(rows, min_length))


def test_corpus_deduplication_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in samples.table_rows("documents")]
    expected = []
    for doc_id, spans, remaining in brute_force(rows, 400):
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, num_removed + len(remaining), num_removed, len(spans), digest)
        )
    actual = queries.repeated_passages(spark, samples.data_folder()).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_handles_edge_cases_periodic_texts_and_min_length_boundary(spark):
    at_min, below_min = (
        samples.random_text(n, 200, "abcdefgh")[:size]
        for n, size in ((7, 400), (8, 399))
    )
    text_to_split = samples.random_text(9, 200, "abcdefgh")[:500]
    texts = [f"1{at_min}2", f"3{at_min}4", f"5{below_min}6", f"7{below_min}8", at_min]
    texts += [
        text_to_split,
        text_to_split[:250],
        text_to_split[250:],
        "z" * 400,
        "y" * 401,
        f"<{'ab' * 50_000}>",
    ]
    texts += ["\x00" * 399 + "!", "\x00" * 399, f"ä{below_min}ö", f"Ĥ{below_min}ü"]
    assert_exact(
        spark, samples.edge_case_texts() + list(enumerate(texts, start=100)), 400
    )


@pytest.mark.parametrize("length, bucket_size", [(1, 1_000), (14, 1_000), (18, 12)])
def test_handles_binary_alphabet_with_many_shared_prefixes(spark, length, bucket_size):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\x00", k=rng.randrange(40))) for _ in range(300)]
    assert_exact(spark, list(enumerate(texts)), length, bucket_size=bucket_size)


def test_handles_duplicate_count_exceeding_bucket_size(spark):
    rng = random.Random(0)
    passage = samples.random_text(0, 90)
    excerpts = (
        passage[rng.randrange(150) : -rng.randrange(1, 150)] for _ in range(150)
    )
    texts = [
        samples.random_text(n % 70, 20) + excerpt + samples.random_text(-n, 9)
        for n, excerpt in enumerate(excerpts)
    ]
    assert_exact(spark, list(enumerate(texts)), 400, bucket_size=40)


def test_empty_input_yields_no_rows(spark):
    assert_exact(spark, [], 400)


def test_periodic_text_has_few_anchors():
    anchors, repeats = find_anchors(b"abc" * 100_000, 400, 66)
    assert len(anchors) < 30 and repeats[0][0] < 400 and repeats[-1][1] > 299_600


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([b"\x00", b"\xff", b"abcdefg"])).map(b"".join))
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    assert [strings[i] for i in multikey_quicksort(Strings.of(strings))] == sorted(
        strings
    )
