"""Tests for source mixing, checked against targets computed with exact fractions."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest

from shelfline.llm import queries
from shelfline.llm.mixing import mix_sources, plan_mix
from tests.helpers import final_plan
from tests.llm import samples


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    capped = {}
    while True:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(weights.values())
        )
        over_cap = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_plan(rows):
    """Check the planned sizes, target and copy count of each (text, source, plan) tuple."""
    sizes = Counter()
    for text, source, _ in rows:
        sizes[source] += count_words(text)
    targets = expected_targets(sizes)
    for text, source, plan in rows:
        assert (plan.size, plan.source_size) == (count_words(text), sizes[source])
        assert plan.target == pytest.approx(float(targets[source]))
        sampling_rate = targets[source] / (sizes[source] or 1)
        assert plan.copies in (math.floor(sampling_rate), math.ceil(sampling_rate))


def test_corpus_is_sampled_by_source_weight(spark):
    plan_by_id = {
        row.doc_id: row
        for row in queries.source_mix(spark, samples.data_folder()).collect()
    }
    assert all(row.taken == row.size * row.copies for row in plan_by_id.values())
    rows = samples.table_rows("documents")
    assert_valid_plan(
        [(row["text"], row["source"], plan_by_id[row["doc_id"]]) for row in rows]
    )
    target_ratios = Counter()
    for row in rows:
        target_ratios[row["source"]] += (
            plan_by_id[row["doc_id"]].taken / plan_by_id[row["doc_id"]].target
        )
    assert all(abs(ratio - 1) < 0.05 for ratio in target_ratios.values())


def test_plan_handles_edge_cases_and_capped_sources(spark):
    sources = [
        "only null",
        "",
        "",
        None,
        "Z",
        "a",
        "a",
        "\U0001f9ec",
        "￿",
        None,
        "-",
        "+",
        "é",
    ]
    rows = [
        (*row, None, source)
        for row, source in zip(samples.edge_case_texts(), sources, strict=True)
    ]
    plan = plan_mix(samples.make_documents(spark, rows), (1, 2, 3)).collect()
    assert len(plan) == len(rows)
    assert_valid_plan([(row.document.text, row.document.source, row) for row in plan])


def test_mix_approximates_targets_regardless_of_partitioning(spark, capsys):
    sources = ["hot", "hot", "hot", "rare", None, "unwanted"]
    rows = [(n, "word " * (1 + n % 7), None, sources[n % 6]) for n in range(12_000)]
    documents_df = samples.make_documents(spark, rows)
    weights = {"hot": 2, "rare": 4, None: 4}
    mixed_df = mix_sources(documents_df, weights)
    assert mixed_df.columns == documents_df.columns
    assert "Exchange hashpartitioning" not in final_plan(mixed_df, capsys)
    proportions = Counter()
    for row in (mixed_rows := mixed_df.collect()):
        proportions[row.source] += count_words(row.text) / 48_000
    assert proportions == pytest.approx({"hot": 0.2, "rare": 0.4, None: 0.4}, abs=0.015)
    assert Counter(
        mix_sources(documents_df.repartition(7), weights).collect()
    ) == Counter(mixed_rows)


def test_id_only_plan_matches_full_plan_without_rereading_text(spark):
    documents_df = spark.read.parquet(
        f"{samples.data_folder('sf0.001')}/documents.parquet"
    )
    full_df, id_only_df = (
        plan_mix(documents_df, (1, 2, 3), columns=columns).select(
            "document.doc_id", "size", "copies"
        )
        for columns in ([], ["doc_id"])
    )
    assert sorted(id_only_df.collect()) == sorted(full_df.collect())
    assert set(id_only_df.inputFiles()).isdisjoint(documents_df.inputFiles())


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_yields_empty_mix(spark, rows):
    assert mix_sources(samples.make_documents(spark, rows), (1, 2, 3)).isEmpty()
