"""What the load and mart jobs do to stored tables: reruns, refusals, failures and restarts."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, col, raise_error, when

from shelfline import schemas
from shelfline.operators import marts
from shelfline.plans.daily import backfill, load_resumably
from shelfline.plans.load import EmptyBatchError, archive_source, load, load_landed
from shelfline.plans.purge import purge
from shelfline.plans.refresh import reconcile, refresh
from shelfline.session import run_concurrently
from shelfline.sources.csv_export import csv_table
from shelfline.sources.datasets import archive_table
from shelfline.sources.dated_table import DatedTable
from shelfline.sources.warehouse import TABLE_SCHEMAS, Warehouse
from shelfline.workspace import shared_folder
from tests.helpers import (
    D1,
    D2,
    D3,
    files_under,
    write_raw_file,
    raw_lines,
    snapshot_rows,
    collect_statuses,
)


@pytest.fixture
def break_writes(monkeypatch):
    """Return a function that injects task failures into writes to a table (None disables it)."""
    original_overwrite = DatedTable.overwrite

    def inject_write_failure(failing_table):
        def patched_overwrite(table, df, *args):
            if table == failing_table:
                error_expr = when(col("load_date") == D2, raise_error("disk on fire"))
                df = df.withColumn("status", coalesce(error_expr, "status"))
            original_overwrite(table, df, *args)

        monkeypatch.setattr(DatedTable, "overwrite", patched_overwrite)

    return inject_write_failure


def test_load_upserts_single_partition_idempotently(spark, warehouse, zone, bucket):
    existing_rows = [
        ("a", D1, "old"),
        ("a", D2, "old"),
        ("a", D2, "older"),
        ("b", D2, "kept"),
    ]
    warehouse.snapshot.overwrite(snapshot_rows(spark, existing_rows))
    other_partition_files = files_under(f"{warehouse.snapshot.location}/load_date={D1}")
    write_raw_file(bucket, D1, "1.jsonl", {"id": "a", "status": "not asked for"})
    write_raw_file(
        bucket,
        D2,
        "1.jsonl",
        {"id": "a", "status": "x"},
        {"id": "c", "status": "x"},
        "junk",
    )
    write_raw_file(
        bucket,
        D2,
        "2.jsonl",
        {"id": "c", "status": "y"},
        {"id": "c", "status": "z"},
        {"id": "a"},
    )
    expected = [
        existing_rows[0],
        ("a", D2, None),
        ("a", D2, None),
        existing_rows[3],
        ("c", D2, "z"),
    ]
    for _ in range(2):
        assert load_landed(warehouse, zone, [D2, D3]).n_records == {D2: 5, D3: 0}
        assert (
            collect_statuses(spark.table(f"{warehouse.namespace}.ods_manga"))
            == expected
        )
    assert (
        files_under(f"{warehouse.snapshot.location}/load_date={D1}")
        == other_partition_files
    )


def test_concurrent_loads_of_same_date_do_not_lose_or_duplicate_rows(spark, warehouse):
    def make_load_job(manga_id):
        lines_df = raw_lines(spark, {D1: [{"id": manga_id}, {"id": "shared"}]})
        job_warehouse = Warehouse(spark, warehouse.root, warehouse.namespace)
        return lambda: load(job_warehouse, archive_source(lines_df), D1)

    run_concurrently(spark, [make_load_job("a"), make_load_job("b")])
    assert collect_statuses(warehouse.snapshot.read()) == [
        (key, D1, None) for key in ("a", "b", "shared")
    ]


def test_empty_batch_is_rejected_without_writing(spark, warehouse):
    warehouse.snapshot.overwrite(snapshot_rows(spark, [("a", D1, "old")]))
    files_before = files_under(warehouse.root)
    report = load(warehouse, archive_source(raw_lines(spark, {D1: ["", "[1]"]})), D1)
    with pytest.raises(EmptyBatchError, match=str(D1)):
        report.require_records()
    assert files_under(warehouse.root) == files_before


@pytest.mark.parametrize(
    "text", ["2024-3-1", "2024-02-30", "20240301", "2024-03-01 ", "today"]
)
def test_load_rejects_invalid_dates(warehouse, zone, text):
    with pytest.raises(ValueError):
        load_landed(warehouse, zone, text)


def test_failed_load_preserves_existing_rows_and_resumes(
    spark, warehouse, break_writes
):
    warehouse.snapshot.overwrite(snapshot_rows(spark, [("a", D1, "old")]))
    files_before = files_under(warehouse.snapshot.location)
    source = archive_source(
        raw_lines(spark, {D1: [{"id": "a", "status": "new"}], D2: [{"id": "b"}]})
    )

    def run_load():
        return load_resumably(warehouse, source, [D1, D2], "march")

    break_writes(warehouse.snapshot)
    with pytest.raises(PySparkException, match="disk on fire"):
        run_load()
    assert files_under(warehouse.snapshot.location) == files_before
    assert not any(warehouse.mart(name).dates() for name in marts.MARTS)

    break_writes(warehouse.mart("daily_counts"))
    with pytest.raises(PySparkException, match="disk on fire"):
        run_load()
    assert not warehouse.mart("daily_counts").dates()

    break_writes(None)
    assert run_load() == ["daily_counts", "avg_year"]
    assert run_load() == []
    assert sorted(reconcile(warehouse).collect()) == [
        (D1, 1, 1, 1, 1, 1),
        (D2, 1, 1, 1, 1, 1),
    ]
    assert not files_under(f"{shared_folder(spark)}/_staging")
    with pytest.raises(ValueError, match="other dates"):
        load_resumably(warehouse, source, D3, "march")


def test_failed_purge_completes_on_retry_and_is_idempotent(
    spark, warehouse, break_writes
):
    existing_rows = [
        ("a", D1, "x"),
        ("b", D1, "x"),
        ("a", D2, "x"),
        ("b", D2, "x"),
        ("a", D3, "x"),
    ]
    warehouse.snapshot.overwrite(snapshot_rows(spark, existing_rows))
    refresh(warehouse, [D1, D2, D3])
    archive = archive_table(spark, warehouse.root)
    titles_df = snapshot_rows(spark, existing_rows[:1])
    archive.overwrite(
        raw_lines(spark, {D1: [{"id": "a"}, "junk"], D2: [{"uuid": "a"}]})
    )
    break_writes(warehouse.snapshot)
    with pytest.raises(PySparkException, match="disk on fire"):
        purge(warehouse, archive, titles_df)
    break_writes(None)
    purge(warehouse, archive, titles_df)
    assert sorted(reconcile(warehouse).collect()) == [
        (D1, 1, 1, 1, 1, 1),
        (D2, 1, 1, 1, 1, 1),
    ]
    assert archive.read().select("line_no", "line").collect() == [(2, "junk")]
    files_before = files_under(warehouse.root)
    purge(warehouse, archive, titles_df)
    load(warehouse, archive_source(raw_lines(spark, {D1: [{"id": "a"}]})), D1)
    assert files_under(warehouse.root) == files_before


def test_refresh_overwrites_requested_partitions_and_clears_empty_ones(
    spark, warehouse
):
    warehouse.snapshot.overwrite(
        snapshot_rows(spark, [("a", D1, None), ("a", D3, "x")])
    )
    counts_table = warehouse.mart("daily_counts")
    stale_rows = [(date, "stale", 9) for date in (D1, D2, D3)]
    counts_table.overwrite(spark.createDataFrame(stale_rows, schemas.DAILY_COUNTS))
    refresh(warehouse, [D1, D2])
    assert sorted(counts_table.read().collect()) == [(D1, None, 1), (D3, "stale", 9)]
    avg_year_df = spark.read.parquet(warehouse.mart("avg_year").location)
    assert avg_year_df.columns == ["status", "avg_year", "load_date"]


def test_avg_year_avoids_double_rounding(spark):
    groups = [
        ("tie", 2000, 199),
        ("tie", 2001, 1),
        ("under", 2000, 200),
        ("under", 2001, 1),
    ]
    groups += [
        ("negative", -1, 1),
        ("negative", -2, 7),
        ("unknown", 0, 5),
        ("unknown", None, 5),
    ]
    rows = [(D1, year, status, count * 10**10) for status, year, count in groups]
    avg_year_df = marts.avg_year(spark.createDataFrame(rows, schemas.SUMMARY))
    assert dict(avg_year_df.select("status", "avg_year").collect()) == {
        "tie": Decimal("2000.01"),
        "under": Decimal("2000.00"),
        "negative": Decimal("-1.88"),
        "unknown": None,
    }


def test_backfill_validates_range_and_skips_empty_dates(spark, warehouse):
    source = archive_source(
        raw_lines(spark, {D2: [{"id": "a"}], D3: [{"id": "outside"}]})
    )
    with pytest.raises(ValueError, match="before its start"):
        backfill(warehouse, source, D2, D1)
    report = backfill(warehouse, source, str(D1), str(D2))
    assert (report.refused, report.loaded) == ([D1], [D2])
    assert all(table.dates() == [D2] for table in warehouse.tables.values())


def test_concurrent_table_creation_preserves_existing_data(spark, warehouse):
    warehouse.snapshot.overwrite(snapshot_rows(spark, [("a", D1, "x")]))
    instances = [
        Warehouse(spark, warehouse.root, warehouse.namespace) for _ in range(8)
    ]
    run_concurrently(spark, [instance.ensure_tables for instance in instances])
    warehouse.ensure_tables()
    row_counts = [
        spark.table(f"{warehouse.namespace}.{name}").count() for name in TABLE_SCHEMAS
    ]
    assert row_counts == [1, 0, 0, 0]
    with pytest.raises(ValueError, match="another namespace"):
        Warehouse(spark, f"{warehouse.root}/other", warehouse.namespace).ensure_tables()


def test_csv_reexport_overwrites_partition_files(spark, tmp_path):
    export_table = csv_table(spark, str(tmp_path))
    export_table.overwrite(
        snapshot_rows(spark, [("a", date, "first") for date in (D1, D2, D3)])
    )
    export_table.replace(snapshot_rows(spark, [("b", D1, "")]), [D1, D3])
    assert collect_statuses(export_table.read()) == [("a", D2, "first"), ("b", D1, "")]
    [file] = tmp_path.glob(f"load_date={D1}/*.csv")
    assert file.read_text().splitlines() == [
        ",".join(schemas.SNAPSHOT_COLUMNS[:-1]),
        'b,,"",,,,',
    ]
