"""Tests for the field resolution rules. The malformed JSON is synthetic."""

import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, Phase, given
from hypothesis import settings as property_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfline.functions.canonical_json import canonicalize_json
from shelfline.operators.records import classify_lines, normalize
from shelfline.schemas import LINE_KEY, SNAPSHOT_COLUMNS
from tests.brute_force.records import canonical_text
from tests.helpers import D1, raw_lines, collect_rows

parse_timestamp = dt.datetime.fromisoformat

CASES = [
    ("manga_id", '{"id": 7, "uuid": "u"}', "7"),
    ("manga_id", '{"id": null, "mangaId": 1.5, "manga_id": "m"}', "m"),
    ("manga_id", '{"id": "", "uuid": "u"}', ""),
    ("manga_id", '{"id": true, "uuid": "u"}', "u"),
    ("manga_id", '{"id": 9223372036854775808, "uuid": "u"}', "u"),
    ("manga_id", '{"id": 1, "id": 2}', "2"),
    ("manga_id", '{"z":1.50,"a":"é"}', '{"a": "\\u00e9", "z": 1.50}'),
    ("manga_id", "{}", "{}"),
    ("title", '{"title": "", "attributes": {"title": {"en": "E"}}}', ""),
    ("title", '{"title": {"ja": "J", "ru": "R", "en": ""}}', "R"),
    ("title", '{"title": {"zh": 7, "ko": "K", "fr": "F"}}', "K"),
    ("title", '{"title": {"en": "", "ko": "K"}}', ""),
    ("title", '{"title": {}, "attributes": {"title": {"ja": "J"}}}', "J"),
    ("title", '{"attributes": {"title": "plain"}}', None),
    ("title", '{"title": "a\u2028b"}', "a\u2028b"),
    ("status", '{"status": 3, "attributes": {"status": "Hiatus "}}', "Hiatus "),
    ("status", '{"status": "", "attributes": {"status": "x"}}', ""),
    ("status", '{"attributes": null}', None),
    ("last_chapter", '{"last_chapter": "1", "attributes": {"lastChapter": 2}}', "2"),
    ("last_chapter", '{"lastChapter": 10.5}', None),
    ("last_chapter", '{"lastChapter": 12.0, "last_chapter": "007"}', "007"),
    ("year", '{"year": " +1999\\n"}', 1999),
    ("year", '{"year": 0, "publishYear": 2001}', 0),
    ("year", '{"year": null, "attributes": {"year": 1999}}', None),
    ("year", '{"year": null, "attributes": {"year": 1999, "publishYear": 2001}}', 2001),
    ("year", '{"year": "n/a", "publishYear": 2001}', None),
    ("year", '{"year": 1999.0, "publishYear": 2001}', 2001),
    ("year", '{"year": 12345, "publishYear": 2001}', None),
    (
        "tags",
        '{"tags": [{"name": "B"}, "bare", {"name": "A"}, {"name": "B"}]}',
        "B, A, B",
    ),
    ("tags", '{"tags": [], "attributes": {"tags": [{"name": "A"}]}}', "A"),
    ("tags", '{"tags": 0e0, "attributes": {"tags": [{"name": "A"}]}}', "A"),
    ("tags", '{"tags": "a,b", "attributes": {"tags": [{"name": "A"}]}}', None),
    ("tags", '{"tags": [null], "attributes": {"tags": [{"name": "A"}]}}', None),
    ("tags", '{"tags": [{"attributes": {"name": {"en": "", "ru": "R"}}}]}', "R"),
    ("tags", '{"tags": [[1], {"attributes": {"name": {"ko": "K", "ja": "J"}}}]}', "K"),
    ("tags", '{"tags": [{"attributes": {"name": {"ko": null, "ja": "J"}}}]}', None),
    ("tags", '{"tags": [{"name": "", "attributes": {"name": {"en": "E"}}}]}', None),
    (
        "updated_at",
        '{"updatedAt": "junk", "attributes": {"updatedAt": "2024-01-02"}}',
        None,
    ),
    (
        "updated_at",
        '{"updatedAt":5, "attributes":{"updatedAt":"2024-01-02"}}',
        parse_timestamp("2024-01-02"),
    ),
    (
        "updated_at",
        '{"updatedAt": "2024-01-01T10:00:00+09:00"}',
        parse_timestamp("2024-01-01T01:00"),
    ),
    (
        "updated_at",
        '{"updatedAt": "2024-03-10 02:00-00:30"}',
        parse_timestamp("2024-03-10T02:30"),
    ),
    (
        "updated_at",
        '{"updatedAt": "2024-01-01T00:00:00.0000009Z"}',
        parse_timestamp("2024-01-01"),
    ),
    ("updated_at", '{"updatedAt": "9999-12-31T23:00-02:00"}', None),
    ("updated_at", '{"updatedAt": "2023-02-29"}', None),
]

LINES_BY_CLASSIFICATION = {
    "blank": ["", " \t"],
    "record": [' {"a": 1, "a": null} ', json.dumps({"text": "long \\ " * 50_000})],
    "not_object": ["null", "1", '"{}"', "[{}]"],
    "malformed": [
        "\u00a0",
        '{"a":',
        "{} x",
        "{} {}",
        "{}]",
        "{},1]",
        '{"a": NaN}',
        "{'a': 1}",
    ],
}

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


@pytest.fixture(scope="module")
def resolved(spark):
    lines = [line for _, line, _ in CASES]
    rows = collect_rows(normalize(raw_lines(spark, {D1: lines})))
    return {lines[row["line_no"] - 1]: row for row in rows}


@pytest.mark.parametrize(("field", "line", "expected"), CASES)
def test_resolves_field(resolved, field, line, expected):
    assert resolved[line][field] == expected


def test_classifies_lines(spark):
    expected = {
        line: classification
        for classification, lines in LINES_BY_CLASSIFICATION.items()
        for line in lines
    }
    classified_df = classify_lines(raw_lines(spark, {D1: list(expected)}))
    assert dict(classified_df.select("line", "verdict").collect()) == expected


def test_input_without_records_preserves_output_columns(spark):
    empty_df = normalize(raw_lines(spark, {D1: ["", "[]"]}))
    assert empty_df.columns == [*LINE_KEY, *SNAPSHOT_COLUMNS]
    assert empty_df.isEmpty()


@property_settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(values=st.lists(JSON_VALUES, min_size=30, max_size=30))
def test_canonicalize_json_matches_sorted_key_dump(spark, values):
    texts = [json.dumps(value, ensure_ascii=False, indent=1) for value in values]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = df.select("text", canonicalize_json(col("text"))).collect()
    assert dict(actual) == {text: canonical_text(text) for text in texts}
