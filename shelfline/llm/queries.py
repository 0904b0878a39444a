"""Queries that run the corpus operators on a data directory's tables and return summary columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from shelfline.llm.embedding_dedup import find_embedding_components
from shelfline.llm.frames import read_corpus_table, text_bytes
from shelfline.llm.language_id import fit_language_model, with_language
from shelfline.llm.mixing import plan_mix
from shelfline.llm.packing import tokenize_and_chunk, pack_chunks
from shelfline.llm.pii import default_model, with_pii_spans
from shelfline.llm.pii_patterns import PATTERN_KINDS
from shelfline.llm.simhash import find_simhash_components
from shelfline.llm.suffix_dedup import remove_duplicate_substrings
from shelfline.llm.token_counts import with_token_counts
from shelfline.llm.top_k import quantize, find_top_inner_products
from shelfline.llm.vocabularies import resolve_tokenizer_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (1, 2, 3)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token ID checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    chunk_summaries = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_chunks(chunk_summaries, SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing duplicate substrings of at least 400 bytes."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_length=400
    )
    return deduplicated.select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches by integer inner product for every fiftieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("embedding"))
    return find_top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and component (Hamming distance <= 3)."""
    documents = read_corpus_table(spark, data_dir, "documents")
    components = find_simhash_components(documents, shingle_words=3, max_distance=3)
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word counts for a mix with weights 1, 2, 3 and at most three repeats."""
    documents = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(documents, SOURCE_WEIGHTS, max_repeats=3, columns=["doc_id"])
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "document.doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    documents = read_corpus_table(spark, data_dir, "documents")
    token_counts = with_token_counts(
        documents, resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return token_counts.select("doc_id", _n_bytes(), "n_tokens", over_limit)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and component at cosine >= 0.9, flagging representatives."""
    components = find_embedding_components(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )
    return components.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, plus all its PII spans."""
    annotated = with_pii_spans(
        read_corpus_table(spark, data_dir, "documents"), default_model()
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return annotated.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = with_language(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _n_bytes() -> Column:
    return length(text_bytes()).cast("bigint").alias("n_bytes")
