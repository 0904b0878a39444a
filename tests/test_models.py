"""Tests that the models outperform their baselines on held-out titles without data leakage."""

import hashlib
import os
from statistics import fmean, mode

import pytest

from shelfline import schemas
from shelfline.learning import queries
from shelfline.learning.missing_fields import estimate_statuses, estimate_years
from shelfline.learning.tag_suggestions import recommend_tags
from shelfline.matching.across_sources import match_entries
from shelfline.matching.queries import match_across_sources
from tests.brute_force.tables import Tables, group_by, n_distinct
from tests.helpers import D1, raw_lines, collect_rows

STATUSES = ("ongoing", "completed", "hiatus", "cancelled")


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def catalogue(request):
    """Return a dataset with enough data to train on."""
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def check_and_get_test_rows(rows, tables, label_col, get_label):
    """Validate each title's label and train/test split assignment, and return the test rows."""
    labels = {row["manga_id"]: get_label(row) for row in tables.sql("current_rows")}
    assert len(rows) == len(labels)
    assert {row["manga_id"]: row[label_col] for row in rows} == labels
    for row in rows:
        expected_split = "test" if md5(row["manga_id"])[0] in "0123" else "train"
        assert row["role"] == (
            "unlabelled" if row[label_col] is None else expected_split
        )
    return group_by(rows, "role")["test"]


def test_matcher_precision_and_recall_on_held_out_pairs(spark, catalogue):
    rows = collect_rows(match_across_sources(spark, catalogue.folder))
    assert n_distinct(rows, "manga_id") == len(rows)
    test_rows = group_by(rows, "role")["test"]
    is_correct = [row["is_declared"] for row in test_rows if row["is_match"]]
    assert fmean(is_correct) >= 0.8
    assert sum(is_correct) >= 0.7 * len(test_rows)
    assert fmean(row["matches_when_hidden"] for row in test_rows) <= 0.1


def test_matcher_disambiguates_identical_titles_using_other_fields(spark):
    def make_flat_record(manga_id, title, year, **extra_fields):
        return {"id": manga_id, "title": title, "year": year, **extra_fields}

    def make_nested_record(manga_id, title, year):
        return {"id": manga_id, "attributes": {"title": {"en": title}, "year": year}}

    years = range(1800, 2000)
    lines = [make_nested_record(f"n{year}", "Untitled", year) for year in years]
    lines += [make_flat_record(f"f{year}", "UNTITLED!", year) for year in years]
    lines += [
        make_flat_record(f"f{year}", "Untitled", year, uuid=f"n{year}")
        for year in years[:40]
    ]
    lines += [
        make_nested_record("moon", "Paper Moon Diary", 7),
        make_flat_record("typo", "Paper Mon Diary", 7),
    ]
    lines += [make_flat_record("alone", None, None), "{}", ""]
    matches = match_entries(raw_lines(spark, {D1: lines})).collect()
    actual = {row.manga_id: row.is_match and row.candidate_id for row in matches}
    assert actual == {f"f{year}": f"n{year}" for year in years} | {
        "typo": "moon",
        "alone": False,
    }


def test_estimators_return_defaults_without_training_data(spark):
    snapshot_df = spark.createDataFrame([("a", *[None] * 6, D1)], schemas.SNAPSHOT)
    assert estimate_statuses(snapshot_df).collect() == [
        ("a", "unlabelled", None, "ongoing", 0.25)
    ]
    assert estimate_years(snapshot_df).collect() == [("a", "unlabelled", None, 2024.0)]


def test_rare_tag_affects_prediction_in_large_vocabulary(spark):
    common_tags = ", ".join(f"tag {i}" for i in range(2_100))
    labelled = [("hiatus", f"{common_tags}, rare")] * 20 + [
        ("ongoing", common_tags)
    ] * 30
    examples = [*labelled, (None, f"{common_tags}, rare"), (None, common_tags)]
    rows = [
        (str(i), None, status, None, None, tags, None, D1)
        for i, (status, tags) in enumerate(examples)
    ]
    predictions_df = estimate_statuses(spark.createDataFrame(rows, schemas.SNAPSHOT))
    actual = (
        predictions_df.filter("role = 'unlabelled'")
        .select("manga_id", "predicted")
        .collect()
    )
    assert dict(actual) == {"50": "hiatus", "51": "ongoing"}


def test_recommends_cooccurring_tags_then_falls_back_to_popular_tags(spark):
    tag_sets = {"b": "xy", "c": "xy", "d": "x", "e": "z", "f": "z", "g": "zw", "i": "z"}
    rows = [(manga_id, sorted(tags)) for manga_id, tags in tag_sets.items()]
    tags_df = spark.createDataFrame(rows, "manga_id string, tags array<string>")
    actual = {
        row.manga_id: "".join(row.suggestions)
        for row in recommend_tags(tags_df).collect()
    }
    assert actual == {"b": "zw", "c": "zw", "d": "yzw", "g": "xy"} | dict.fromkeys(
        "efi", "wxy"
    )
    assert recommend_tags(tags_df.limit(0)).isEmpty()
