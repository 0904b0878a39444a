"""Tests for the document-to-sequence pipeline, checking each stage's output against its input."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from shelfline.llm.frames import read_corpus_table, checkpoint_to_storage
from tests.llm import samples, test_packing, test_pii, test_simhash


def stage_results(spark, df):
    columns, results = df.columns, [df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = checkpoint_to_storage(stage(spark, df, samples.data_folder()))
        results.append(df.collect())
    return results


def assert_packed(mixed, chunks):
    expected = test_packing.expected_pieces(
        [(row.doc_id, row.text) for row in mixed], 1024
    )
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected)
    assert all(chunk.ids_crc32 == zlib.crc32(chunk.ids) for chunk in chunks)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = samples.data_folder("sf0.001")
    results = stage_results(spark, read_corpus_table(spark, data_dir, "documents"))
    raw, filtered, deduplicated, redacted, mixed, chunks = results
    assert set(filtered) <= set(raw) and len(filtered) >= 0.99 * len(raw)
    components = test_simhash.brute_force([(row.doc_id, row.text) for row in filtered])
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {component for _, _, component in components}
    )
    pii_free = {
        row for row in deduplicated if not list(test_pii.reference_spans(row.text))
    }
    assert pii_free < set(redacted) and len(redacted) == len(deduplicated)
    assert not any(list(test_pii.reference_spans(row.text)) for row in redacted)
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3
    assert_packed(mixed, chunks)

    corpus_pipeline.main(["--data", data_dir, "--output", str(tmp_path / "sequences")])
    sequences_df = spark.read.parquet(str(tmp_path / "sequences")).select(
        "sequence_id", "ids"
    )
    ids_by_sequence = dict(sequences_df.collect())
    assert all(
        ids_by_sequence[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )


@pytest.mark.parametrize(
    "rows, kept", [([], 0), (samples.edge_case_texts(), 7)], ids=["empty", "odd"]
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, rows, kept):
    labelled_rows = [(*row, "ka" if i % 2 else None) for i, row in enumerate(rows)]
    *_, mixed, chunks = stage_results(
        spark, samples.make_documents(spark, labelled_rows)
    )
    assert len(mixed) == kept
    assert_packed(mixed, chunks)
