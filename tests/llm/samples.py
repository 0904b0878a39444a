"""Small test inputs for the corpus operators. All texts here are synthetic."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for results or intermediate columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "spans kept score lang_pred n_tokens size length start offset count rank node label root"
    " document piece key_hash row_key text_key source_key copies target weight norm band content"
    " lot draw turn share ids sequence_id doc_tokens fingerprint component_id n_links list_id"
    " Threshold SOURCE_SIZE document.text a,b;{c}=(d)"
).split()


def data_folder(data_set="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], data_set)


def table_rows(table, data_set="sf0.01"):
    return pq.read_table(f"{data_folder(data_set)}/{table}.parquet").to_pylist()


def random_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "tur", "en", "é", "sha", "vo", "ri", "dan"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_texts():
    """Return (id, text) rows with nulls, duplicates, ties, special characters and a long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "two  Words"),
        (6, random_text(1, 120)),
        (6, random_text(1, 120)),
        (7, random_text(1, 120)),
        (7, random_text(2, 120)),
        (None, random_text(3, 120)),
        (None, None),
        (-8, "NUL \x00 emoji \U0001f9ec kana さにりの É é   <s> <|endoftext|> ▁x"),
        (2**62, random_text(4, 60_000)),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents(spark, rows):
    """Build a DataFrame from (id, text[, lang[, source]]) rows and add the conflicting columns."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA)
    )


def make_embeddings(spark, rows, element_type="float"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def min_reachable_ids(ids, is_linked):
    """Return the minimum non-null id in the connected component of each index."""
    min_ids = {}
    for start in range(len(ids)):
        if start not in min_ids:
            component = [start]
            for node in component:
                neighbours = (
                    other for other in range(len(ids)) if is_linked(node, other)
                )
                component += set(neighbours) - set(component)
            non_null_ids = [ids[node] for node in component if ids[node] is not None]
            min_ids |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [min_ids[node] for node in range(len(ids))]
