"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from shelfline.llm.frames import read_corpus_table, checkpoint_to_storage
from shelfline.llm.language_id import fit_language_model, filter_by_language_score
from shelfline.llm.mixing import mix_sources
from shelfline.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from shelfline.llm.pii import default_model, redact_pii
from shelfline.llm.queries import PACKING_TOKENIZER, SEQUENCE_TOKENS, SOURCE_WEIGHTS
from shelfline.llm.simhash import drop_near_duplicates
from shelfline.llm.vocabularies import resolve_tokenizer_path
from shelfline.session import build_session
from shelfline.workspace import job_scope, new_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents that match no known language.

    Documents with null text or no letters are always dropped. A null ``lang`` alone does not
    exclude a document, and if no document is labelled, all remaining documents are kept.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each SimHash cluster, ordering nulls last."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    return redact_pii(docs, default_model()).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source weights, using each row at most three times.

    The weights cycle through 1, 2, 3 across sources, with the null source last.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, max_repeats=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each chunk a position in a sequence.

    Every copy of a repeated row is packed. Null or empty text yields only the end-of-document token.
    """
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = new_folder(spark, name)
        with job_scope():
            docs = checkpoint_to_storage(stage(spark, docs, sf_dir), checkpoint_path)
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline on a data directory and write the padded training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args(arguments)
    with job_scope():
        chunks = run(build_session("corpus pipeline"), args.data)
        assemble_sequences(chunks, SEQUENCE_TOKENS).write.parquet(args.output)


if __name__ == "__main__":
    main()
