"""Test that sketches stay within their error bounds and forecasts match a Python reference."""

import datetime as dt
import statistics
from collections import Counter

import pytest

from shelfline.quality.queries import approx_frequent_ids
from shelfline.quality.raw_feed import find_frequent_ids
from shelfline.reports import queries
from tests.brute_force.records import parse_records_with_id
from tests.brute_force.tables import group_by, n_distinct, values
from tests.helpers import D1, raw_lines, collect_rows

ONE_DAY = dt.timedelta(days=1)
STATUS_GROUPS = ("ongoing", "completed", "hiatus", "cancelled", "other")


def test_distinct_title_counts_are_within_five_percent(spark, tables):
    by_date = group_by(tables.ods_manga, "load_date")
    rows = collect_rows(queries.approx_distinct_titles(spark, tables.folder))
    assert sorted(row["load_date"] for row in rows) == sorted(by_date)
    for row in rows:
        assert row["n_rows"] == len(by_date[row["load_date"]])
        for column, window_days in (
            ("titles_day", 1),
            ("titles_7d", 7),
            ("titles_to_date", 10**6),
        ):
            dates = [
                date
                for date in by_date
                if 0 <= (row["load_date"] - date).days < window_days
            ]
            exact_count = len(
                {record["manga_id"] for date in dates for record in by_date[date]}
            )
            assert row[column] == pytest.approx(exact_count, rel=0.05)


def test_update_age_percentiles_are_within_one_percent_rank_error(spark, tables):
    groups = group_by(
        [row for row in tables.ods_manga if row["updated_at"]], "load_date", "status"
    )
    rows = collect_rows(queries.approx_update_age(spark, tables.folder))
    assert len(rows) == len(groups)
    for row in rows:
        day_end = dt.datetime.combine(row["load_date"] + ONE_DAY, dt.time())
        group = groups[values(row, "load_date", "status")]
        ages = [
            (day_end - record["updated_at"]) // dt.timedelta(seconds=1)
            for record in group
        ]
        assert row["n_rows"] == len(ages)
        for percentile in (50, 90, 99):
            estimate, rank = row[f"age_p{percentile}"], percentile / 100
            assert estimate in ages
            assert sum(age <= estimate for age in ages) >= (rank - 0.01) * len(ages)
            assert sum(age < estimate for age in ages) <= (rank + 0.01) * len(ages)


def assert_finds_heavy_hitters(rows, counts, min_share):
    total = counts.total()
    estimates = {row["manga_id"]: row["est_records"] for row in rows}
    assert {row["n_total"] for row in rows} == {total}
    assert {key for key, count in counts.items() if count >= min_share * total} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert counts[key] >= min_share / 2 * total
        assert abs(estimate - counts[key]) <= min_share / 4 * total


def test_finds_frequent_ids(spark, tables):
    counts = Counter(row["manga_id"] for row in parse_records_with_id(tables.raw_lines))
    assert_finds_heavy_hitters(
        collect_rows(approx_frequent_ids(spark, tables.folder)), counts, 0.001
    )


def test_finds_frequent_ids_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({"": 3000, "edge": 510, "rare": 100}) + Counter(
        map(str, range(6400))
    )
    lines_df = raw_lines(
        spark, {D1: [{"id": key} for key in counts.elements()]}
    ).repartition(6)
    assert_finds_heavy_hitters(
        collect_rows(find_frequent_ids(lines_df, min_share=0.05, buckets=2)),
        counts,
        0.05,
    )


def test_feed_without_ids_has_no_frequent_ids(spark):
    assert find_frequent_ids(raw_lines(spark, {D1: ["{}", ""]})).collect() == []


def test_forecast_matches_linear_regression(spark, tables):
    dates = sorted(group_by(tables.ods_manga, "load_date"))
    day_offsets = [(date - dates[-1]).days for date in dates]
    expected = {}
    for status, rows in group_by(tables.ods_manga, "status").items():
        by_date = group_by(rows, "load_date")
        counts = [n_distinct(by_date[date], "manga_id") for date in dates]
        fit = statistics.linear_regression(day_offsets, counts)
        for horizon in range(1, 8):
            expected[status, dates[-1] + horizon * ONE_DAY] = max(
                0, fit.intercept + horizon * fit.slope
            )
    rows = collect_rows(queries.forecast_status_counts(spark, tables.folder))
    assert {row["n_points"] for row in rows} == {len(dates)}
    actual = {values(row, "status", "forecast_date"): row["forecast"] for row in rows}
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-9)
