"""Tests for purging titles: snapshot scan counts, concurrent writers and edge-case rows."""

import pytest

from shelfline import schemas
from shelfline.plans.purge import purge
from shelfline.plans.queries import purge_titles
from shelfline.plans.refresh import reconcile, refresh
from shelfline.sources.datasets import archive_table
from tests.helpers import (
    D1,
    D2,
    D3,
    files_under,
    raw_lines,
    count_rows_read,
    snapshot_rows,
)


def write_dataset(folder, snapshot_df, lines_df):
    snapshot_df.write.parquet(f"{folder}/ods_manga.parquet")
    lines_df.write.parquet(f"{folder}/raw_lines.parquet")
    return str(folder)


def test_purge_scans_snapshot_once_per_step(spark, tmp_path):
    existing_rows = [
        (str(key), D1, "x" if key else "cancelled") for key in range(2_000)
    ]
    folder = write_dataset(
        tmp_path,
        snapshot_rows(spark, existing_rows),
        raw_lines(spark, {D1: [{"id": 0}]}),
    )
    steps = [
        "copy",
        "build marts",
        "list titles",
        "count listed",
        "rewrite",
        "read back",
    ]
    n_rows_read = count_rows_read(spark, lambda: purge_titles(spark, folder).collect())
    assert n_rows_read // len(existing_rows) == len(steps)


@pytest.mark.parametrize("keys", ["abcd", ""])
def test_marts_reflect_write_just_before_purge_acquires_lease(
    spark, warehouse, monkeypatch, keys
):
    warehouse.snapshot.overwrite(snapshot_rows(spark, [("a", D1, "x"), ("b", D1, "x")]))
    original_writing = warehouse.writing

    def inject_competing_write(*args):
        with original_writing(*args) as write_lease:
            snapshot_df = snapshot_rows(spark, [(key, D1, "x") for key in keys])
            warehouse.snapshot.replace(snapshot_df, D1, write_lease)
        return original_writing(*args)

    monkeypatch.setattr(warehouse, "writing", inject_competing_write)
    purge(
        warehouse,
        archive_table(spark, warehouse.root),
        snapshot_rows(spark, [("a", D1, "x")]),
    )
    assert reconcile(warehouse).collect() == ([(D1, 3, 3, 3, 1, 1)] if keys else [])


def test_purge_rebuilds_only_affected_mart_partitions_from_snapshot(spark, warehouse):
    warehouse.snapshot.overwrite(
        snapshot_rows(spark, [("z", D1, "old"), ("z", D2, "old")])
    )
    refresh(warehouse, [D1, D2])
    existing_rows = [("a", D1, "x"), ("b", D1, None), (None, D1, None), ("b", D2, "x")]
    warehouse.snapshot.overwrite(snapshot_rows(spark, existing_rows))
    partition_paths = [
        f"{table.location}/load_date={D2}" for table in warehouse.tables.values()
    ]
    files_before = list(map(files_under, partition_paths))
    purge(
        warehouse,
        archive_table(spark, warehouse.root),
        snapshot_rows(spark, existing_rows[:1]),
    )
    counts_df = warehouse.mart("daily_counts").read()
    assert sorted(counts_df.collect()) == [(D1, None, 2), (D2, "old", 1)]
    assert list(map(files_under, partition_paths)) == files_before


def test_report_handles_null_empty_and_duplicate_ids_and_line_numbers(spark, tmp_path):
    existing_rows = [("a", D1, "cancelled")] * 2 + [
        ("", D1, "cancelled"),
        (None, D1, "cancelled"),
    ]
    existing_rows += [("b", D1, None)] * 2 + [("a", D2, None), ("b", None, "cancelled")]
    # Synthetic lines, some of them intentionally malformed.
    lines = [(1, D1, '{"id": "a"}')] * 2 + [
        (2, D1, '{"id": ""}'),
        (2, D1, "shares its place"),
    ]
    lines += [
        (None, D1, '{"id": "a"}'),
        (3, D1, None),
        (4, D1, ""),
        (1, D3, '{"id": "b"}'),
    ]
    archive_rows = [
        ("a.jsonl", line_no, date, None, line) for line_no, date, line in lines
    ]
    archive_df = spark.createDataFrame(archive_rows, schemas.RAW_LINES)
    report_df = purge_titles(
        spark, write_dataset(tmp_path, snapshot_rows(spark, existing_rows), archive_df)
    )
    expected = [(D1, 4, 3, 3, 3, 3), (D2, 0, 0, 1, 0, 0), (D3, 0, 1, 0, 0, 0)]
    assert sorted(report_df.collect()) == expected


def test_empty_tables_produce_empty_report(spark, tmp_path):
    folder = write_dataset(tmp_path, snapshot_rows(spark, []), raw_lines(spark, {}))
    assert purge_titles(spark, folder).isEmpty()
