"""Tests for SimHash deduplication, checked against all-pairs fingerprint comparison."""

import random
import re
from collections import Counter

import pytest
import xxhash

from shelfline.llm import queries
from shelfline.llm.hamming_trie import build_hamming_edges
from shelfline.llm.simhash import drop_near_duplicates, find_simhash_components
from tests.llm import samples


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2)) if words]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [fingerprint(text) for _, text in rows]
    components = samples.min_reachable_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return list(zip(ids, fingerprints, components, strict=True))


def test_corpus_components_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in samples.table_rows("documents")]
    expected = [
        (doc_id, f"{simhash:016x}", component)
        for doc_id, simhash, component in brute_force(rows)
    ]
    actual = queries.near_duplicate_documents(spark, samples.data_folder()).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_edge_case_components_match_brute_force(spark):
    actual = find_simhash_components(
        samples.make_documents(spark, samples.edge_case_texts())
    ).collect()
    unsigned_rows = [
        (doc_id, simhash % 2**64, component) for doc_id, simhash, component in actual
    ]
    assert Counter(unsigned_rows) == Counter(brute_force(samples.edge_case_texts()))


def test_transitive_near_duplicates_use_min_doc_id_as_component_id(spark):
    texts = [
        samples.random_text(seed, 400 + 2 * edits)
        for seed in range(25)
        for edits in range(8)
    ]
    rows = list(
        zip(random.Random(0).sample(range(1_000), len(texts)), texts, strict=True)
    )
    expected = brute_force(rows)
    assert len({simhash for _, simhash, _ in expected}) > 3 * len(
        {component for *_, component in expected}
    )
    actual = (
        find_simhash_components(samples.make_documents(spark, rows))
        .drop("fingerprint")
        .collect()
    )
    assert dict(actual) == {doc_id: component for doc_id, _, component in expected}
    deduplicated = drop_near_duplicates(samples.make_documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {component for *_, component in expected}
    )


def test_deduplication_keeps_one_row_per_component(spark):
    rows = samples.edge_case_texts() + [(9, samples.random_text(4, 60_000) + " more")]
    documents_df = samples.make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [rows[i] for i in (0, 3, 4, 5, 8, 9, 11, 13)]
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_empty_input_yields_no_components(spark):
    assert find_simhash_components(samples.make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "distance, rows_per_task", [(0, 1_000), (3, 1_000), (6, 1_000), (3, 90)]
)
def test_trie_join_components_match_brute_force(spark, distance, rows_per_task):
    """A third of the fingerprints share their first block; the rest form near-duplicate chains."""
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(48 if n % 3 == 0 else 64) for n in range(200)]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted(set(fingerprints))
    signed = [simhash - (simhash >> 63 << 64) for simhash in fingerprints]
    nodes_df = spark.createDataFrame([(node,) for node in signed], "node bigint")
    edges = set(
        map(frozenset, build_hamming_edges(nodes_df, distance, rows_per_task).collect())
    )
    actual = samples.min_reachable_ids(
        signed, lambda a, b: {signed[a], signed[b]} in edges
    )
    assert actual == samples.min_reachable_ids(
        signed, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    )
