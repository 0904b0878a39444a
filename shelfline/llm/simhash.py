"""Detect near-duplicate documents with SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, so exact duplicates share a single graph node.
"""

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    concat_ws,
    count,
    struct,
    xxhash64,
)

from shelfline.llm.frames import label_components, checkpoint_to_storage, text_bytes
from shelfline.llm.hamming_trie import build_hamming_edges
from shelfline.operators.skew import broadcast_if_small, join_skewed

_SEED = 42
_CHUNK_SIZE = 1 << 18
_WHITESPACE_PATTERN = re.compile(rb"\s")


def find_simhash_components(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``doc_id``, 64-bit text ``fingerprint`` and ``component_id`` of each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest ``doc_id``. Null and blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with a null
    ``doc_id`` are also matched, but ``component_id`` is null only if all its IDs are null.
    """
    fingerprints = checkpoint_to_storage(
        documents.select("doc_id", compute_simhash(shingle_words).alias("node"))
    )
    components = _find_components(fingerprints, col("doc_id"), max_distance)
    return join_skewed(fingerprints, components, ["node"]).select(
        "doc_id",
        col("node").alias("fingerprint"),
        col("component").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``find_simhash_components`` component.

    Rows are returned unchanged. Null IDs sort last. If several rows tie, exactly one is kept.
    """
    doc_id = col("doc_id")
    row_key = concat_ws(":", doc_id, xxhash64(text_bytes())).alias("row_key")
    fingerprints = checkpoint_to_storage(
        documents.select(doc_id, row_key, compute_simhash(shingle_words).alias("node"))
    )
    components = _find_components(
        fingerprints, struct(doc_id.isNull(), doc_id, "row_key"), max_distance
    )
    is_representative = bool_or(col("row_key") == col("component.row_key"))
    key_stats = join_skewed(fingerprints, components, ["node"]).groupBy("row_key")
    key_stats = key_stats.agg(
        is_representative.alias("stays"), count("*").alias("rows")
    )
    duplicate_keys = checkpoint_to_storage(
        key_stats.filter(~col("stays") | (col("rows") > 1)).drop("rows")
    )
    duplicate_keys = broadcast_if_small(duplicate_keys)

    keyed_documents = documents.select(struct("*").alias("document"), row_key)
    deduplicated = join_skewed(keyed_documents, duplicate_keys, ["row_key"], "anti")
    tied_keys = duplicate_keys.filter("stays")
    if not tied_keys.isEmpty():
        representatives = join_skewed(
            keyed_documents, tied_keys, ["row_key"], "semi"
        ).dropDuplicates(["row_key"])
        deduplicated = deduplicated.unionByName(representatives)
    return deduplicated.select("document.*")


def compute_simhash(shingle_words: int = 3) -> Column:
    """Compute the SimHash of ``text``: bits set in over half of its word shingles' XXH64 hashes.

    Only A to Z are lowercased, words are split on ASCII whitespace, and repeated shingles count
    each time. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _simhash_text(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprints, ">i8").astype(np.int64))

    return simhash(text_bytes())


def _find_components(
    fingerprints: DataFrame, label: Column, max_distance: int
) -> DataFrame:
    """Map each fingerprint ``node`` to the minimum ``label`` in its connected ``component``."""
    nodes = checkpoint_to_storage(
        fingerprints.groupBy("node").agg(F.min(label).alias("label"))
    )
    return label_components(nodes, build_hamming_edges(nodes, max_distance)).drop(
        "label"
    )


def _simhash_text(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, itertools.repeat(_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles one chunk at a time to limit memory use on long texts."""
    words, start, has_shingles = [], 0, False
    while start < len(text):
        separator = _WHITESPACE_PATTERN.search(text, start + _CHUNK_SIZE)
        end = separator.end() if separator else len(text)
        words += text[start:end].lower().split()
        if len(words) >= size:
            yield map(
                b" ".join,
                zip(*(words[offset:] for offset in range(size)), strict=False),
            )
            words, has_shingles = words[len(words) - size + 1 :], True
        start = end
    if words and not has_shingles:
        yield iter([b" ".join(words)])
