"""Tests for PII detection, using reference regexes, hand-written cases and brute-force labelling.

All names, addresses and numbers in these tests are synthetic.
"""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import pii, queries
from shelfline.llm.pii_examples import generate_synthetic_examples
from shelfline.llm.pii_patterns import Span, find_pattern_spans
from shelfline.llm.pii_segments import SegmentModel
from shelfline.llm.semi_crf import Lattice, SemiMarkovCrf
from tests.llm import samples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model():
    return pii.default_model()


def reference_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def detect_pii(text, model):
    (spans,) = pii.find_spans(pa.array([text]), model)
    return [(kind, text[start:end]) for kind, start, end in spans]


def test_corpus_spans_match_reference_and_clean_documents_have_none(spark):
    pii_df = queries.personal_data(spark, samples.data_folder())
    rows_by_id = {row.doc_id: row for row in pii_df.collect()}
    for document in samples.table_rows("documents"):
        row, spans = rows_by_id[document["doc_id"]], list(
            reference_spans(document["text"])
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans) and (spans or not row.spans)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*"a@.-+ (é07", "1.2", "256", "4111 1111", "b@c.d"])).map(
        "".join
    )
)
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == list(reference_spans(text))


def test_long_runs_take_linear_time():
    assert find_pattern_spans("a" * 500_000 + " @ " + "9" * 500_000 + ".1.1.1") == []


@pytest.mark.parametrize(
    "text, expected",
    [
        ("We spoke with Dr. Ilse Brandvold about it.", [("name", "Ilse Brandvold")]),
        (
            "Hello, my name is Tomas Q. Verhage and I write.",
            [("name", "Tomas Q. Verhage")],
        ),
        ("Dear Dr. Ilse Brandvold, thank you.", [("name", "Ilse Brandvold")]),
        ("Dear Mr. Verhage, we write again.", [("name", "Verhage")]),
        ("Ask Herr Prof. Tomas Verhage about it.", [("name", "Tomas Verhage")]),
        ("We met Prof. Dr. Łucja Brandvold today.", [("name", "Łucja Brandvold")]),
        ("Contact Ilse Brandvold at the office.", [("name", "Ilse Brandvold")]),
        ("Name:\nIlse Brandvold", [("name", "Ilse Brandvold")]),
        ("Name:\r\n  Brandvold\n", [("name", "Brandvold")]),
        ("Tomas Verhage said that it rained.", [("name", "Tomas Verhage")]),
        ("We flew to New York in spring.", []),
        ("Contact Us", []),
        ("Call (555) 010-4477 after noon.", [("telephone", "(555) 010-4477")]),
        ("She was born on 12/03/1984 in a village.", [("birth_date", "12/03/1984")]),
        (
            "Send it to 42 Larkspur Avenue before Friday.",
            [("address", "42 Larkspur Avenue")],
        ),
        ("His SSN is 000-12-3456, he said.", [("national_id", "000-12-3456")]),
        (
            "Mail ilse at example dot org today.",
            [("spelled_mailbox", "ilse at example dot org")],
        ),
        (
            "Ask andré.7@example.org now.",
            [("email", ".7@example.org"), ("mailbox", "andré.7@example.org")],
        ),
        ("Row 17 4111111111111111 was paid.", [("payment_card", "4111111111111111")]),
        ("Order 4111111111111112 was paid.", []),
        ("The bridge opened on 12/03/1984 and cost $120.50 a metre.", []),
        ("See Version 2.0 of the Apache License, page 114.", []),
    ],
)
def test_model_detects_pii_missed_by_patterns(model, text, expected):
    assert detect_pii(text, model) == expected


def test_precision_and_recall_on_held_out_examples(model):
    examples = generate_synthetic_examples(1_000, seed=1)
    expected = {
        (text_index, span)
        for text_index, (_, spans) in enumerate(examples)
        for span in spans
    }
    predicted = set(model.find(text for text, _ in examples))
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    "seen, unseen", [("Ilse Brandvold", "Tomas Verhage"), ("ilse", "tomas")]
)
def test_model_learns_names_without_cue_words(seen, unseen):
    example = f"a note for <{seen}> today", [Span("name", 12, 12 + len(seen))]
    text = f"{samples.random_text(1, 400)} <{unseen}> {samples.random_text(2, 400)}"
    assert detect_pii(text, SegmentModel.train([example] * 50)) == [("name", unseen)]


def test_training_warns_about_unlearnable_spans():
    examples = [
        ("Dr. Ilse", [Span("name", 4, 8)]),
        ("Dr. Ilse", [Span("name", 4, 6)]),
        ("7 " * 20, [Span("number", 0, 39)]),
    ]
    with pytest.warns(UserWarning, match=r"2 of 3 spans.*\(1, 4, 6\), \(2, 0, 39\)"):
        SegmentModel.train(examples)


def test_entity_extending_far_from_trigger_is_not_truncated(model):
    mailbox = "é" * 100 + "@example.org"
    assert detect_pii(f"Write to {mailbox} now.", model) == [("mailbox", mailbox)]


def test_detects_every_phone_number_in_long_table(model):
    actual = detect_pii("row 17, phone 555-010-4477 today\n" * 3_000, model)
    assert actual == [("telephone", "555-010-4477")] * 3_000


def test_redaction_changes_only_pii_spans(spark, model):
    pii_suffix = (
        " \U0001f9ec mail andré.7@example.org or +1 555 010 4477 from 192.0.2.1"
    )
    rows = samples.edge_case_texts() + [
        (30, samples.random_text(4, 60_000) + pii_suffix)
    ]
    documents_df = samples.make_documents(spark, rows)
    *unchanged_rows, redacted_row = pii.redact_pii(documents_df, model).collect()
    assert unchanged_rows == documents_df.collect()[:-1]
    assert redacted_row.text.endswith(" \U0001f9ec mail [MAILBOX] or [PHONE] from [IP]")
    annotated_rows = pii.with_pii_spans(documents_df, model).collect()
    assert [len(row.spans) for row in annotated_rows] == [0] * len(unchanged_rows) + [4]


def test_empty_input_yields_no_spans(spark, model):
    assert pii.with_pii_spans(samples.make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_and_expected_counts_match_brute_force(seed):
    rng, num_tokens = np.random.default_rng(seed), 6
    spans = [
        (last, length) for length in (1, 2, 3) for last in range(length, num_tokens + 1)
    ]
    features = np.arange(len(spans))[:, None]
    lattice = Lattice(
        np.array([0]), np.array([num_tokens]), *np.array(spans).T, features, 3
    )
    crf = SemiMarkovCrf(rng.normal(size=(len(spans), 2)), rng.normal(size=(3, 3)))
    scores = crf.scores(lattice)

    def enumerate_labellings(position, prev_label):
        if position == num_tokens:
            yield crf.transitions[prev_label, 0], []
        for last, length in spans:
            for label in range(length > 1, 3) if last - length == position else ():
                step_score = (
                    crf.transitions[prev_label, label] + scores[last, length - 1, label]
                )
                for score, rest in enumerate_labellings(last, label):
                    yield step_score + score, [(position + 1, last, label), *rest]

    labellings = list(enumerate_labellings(0, 0))
    assert sorted(crf.decode(lattice)) == [
        segment for segment in max(labellings)[1] if segment[2]
    ]
    expected_segments = np.zeros_like(scores)
    normalizer = sum(np.exp(score) for score, _ in labellings)
    expected_transitions = np.zeros((3, 3))
    for score, segments in labellings:
        path = [0, *(label for *_, label in segments), 0]
        np.add.at(
            expected_transitions, (path[:-1], path[1:]), np.exp(score) / normalizer
        )
        for first, last, label in segments:
            expected_segments[last, last - first, label] += np.exp(score) / normalizer
    actual_segments, actual_transitions = crf.expected_counts(lattice, scores)
    assert actual_segments == pytest.approx(expected_segments, abs=1e-4)
    assert actual_transitions == pytest.approx(expected_transitions, abs=1e-4)
