"""Tests for token counting, checked against the sentencepiece library."""

from collections import Counter

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfline.llm import queries
from shelfline.llm.token_counts import MergeTable, TokenCounter, with_token_counts
from shelfline.llm.vocabularies import resolve_tokenizer_path
from tests.llm import samples

TOKENIZER_PATH = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=TOKENIZER_PATH)
COUNTER = TokenCounter(MergeTable.read(TOKENIZER_PATH))
PIECES = st.integers(0, len(REFERENCE_TOKENIZER) - 1).map(
    REFERENCE_TOKENIZER.id_to_piece
)


def test_corpus_token_counts_match_sentencepiece(spark):
    rows = samples.table_rows("documents")
    counts = map(len, REFERENCE_TOKENIZER.encode([row["text"] for row in rows]))
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 4096)
        for row, count in zip(rows, counts, strict=True)
    ]
    actual = queries.document_token_counts(spark, samples.data_folder()).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_handles_edge_cases_and_very_long_words(spark):
    rows = samples.edge_case_texts() + [
        (20, "ab" * 100_000),
        (21, "word  " * 400_000),
        (22, " " * 999),
    ]
    counts_df = with_token_counts(
        samples.make_documents(spark, rows), TOKENIZER_PATH
    ).select("doc_id", "n_tokens")
    expected = [
        (doc_id, len(REFERENCE_TOKENIZER.encode(text or ""))) for doc_id, text in rows
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


def test_invalid_bytes_count_as_replacement_characters(spark):
    # The invalid UTF-8 is synthetic test data.
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    actual = with_token_counts(invalid_df, TOKENIZER_PATH).select("n_tokens").first()
    assert actual.n_tokens == len(REFERENCE_TOKENIZER.encode("a�b"))


def test_word_boundaries_never_split_vocabulary_pieces():
    assert COUNTER.find_words(" one,two... триfour") == [
        " one",
        ",",
        "two",
        "...",
        " три",
        "four",
    ]
    pieces = [piece for piece in COUNTER.ranks if len(piece) > 1]
    assert all(COUNTER.find_words(piece) == [piece] for piece in pieces)


def test_empty_input_yields_no_counts(spark):
    assert (
        with_token_counts(samples.make_documents(spark, []), TOKENIZER_PATH).collect()
        == []
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(PIECES | st.text(max_size=4) | st.text(" ▁\r\n", max_size=20)).map("".join)
)
def test_token_count_matches_sentencepiece_for_arbitrary_text(text):
    assert COUNTER.count(text) == len(REFERENCE_TOKENIZER.encode(text))
