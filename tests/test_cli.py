"""End-to-end tests for the command-line interface."""

import datetime as dt
import functools
import os

import pytest

from shelfline import cli
from shelfline.sources.csv_export import csv_table
from shelfline.sources.live_api import ApiResponse, Fetcher
from shelfline.workspace import shared_folder
from tests.helpers import (
    D1,
    D2,
    files_under,
    write_raw_file,
    snapshot_rows,
    collect_statuses,
)


@pytest.fixture
def run(spark, warehouse, bucket, tmp_path):
    """Return a function that runs a CLI command, expanding placeholders for the test's paths."""
    placeholders = {
        "BUCKET": ["--bucket", str(bucket)],
        "WAREHOUSE": [
            "--warehouse",
            warehouse.root,
            "--namespace",
            warehouse.namespace,
        ],
        "DATA": ["--data", warehouse.root],
        "LOG": ["--log-to", warehouse.root],
        "REQUESTS": ["--input", f"{warehouse.root}/api_responses"],
        "OUTPUT": ["--output", str(tmp_path / "output")],
    }

    def run_command(command):
        return cli.main(
            [
                arg
                for token in command.split()
                for arg in placeholders.get(token, [token])
            ]
        )

    return run_command


def test_daily_job_runs_from_api_to_marts(run, spark, warehouse, tmp_path, monkeypatch):
    def connect():
        return lambda url, *_: (
            ApiResponse(200, '[{"id": 1, "year": 1999}]')
            if url == "up"
            else ApiResponse()
        )

    patched_init = functools.partialmethod(Fetcher.__init__, connect=connect)
    monkeypatch.setattr(Fetcher, "__init__", patched_init)
    options = "BUCKET LOG --retries 0 --rate 1000 --primary down"
    initial_files = files_under(shared_folder(spark)).keys()
    assert run(f"extract --dates {D2} {options}") == 1
    assert run(f"daily --dates {D1} WAREHOUSE {options} --fallback up") == 0
    assert warehouse.mart("avg_year").read().collect() == [(D1, None, 1999)]
    assert files_under(shared_folder(spark)).keys() == initial_files

    assert run("query failed_runs DATA OUTPUT") == 0
    failures_df = spark.read.parquet(str(tmp_path / "output")).select(
        "load_date", "error"
    )
    assert failures_df.collect() == [(D2, "primary: no answer")]
    assert run("stream failover_delay REQUESTS WAREHOUSE") == 0
    delays_df = spark.read.parquet(f"{warehouse.root}/failover_delay/delays").filter(
        "page_offset = 0"
    )
    assert delays_df.select("primary_status", "fallback_status").collect() == [
        (None, 200)
    ]


def test_exit_code_reports_data_availability(run, bucket):
    write_raw_file(bucket, D1, "empty.jsonl")
    assert run(f"ready --dates {D1} BUCKET") == 0
    assert run(f"ready --dates {D1} {D2} BUCKET") == 1
    assert run(f"load --dates {D1} BUCKET WAREHOUSE") == 1


def test_resume_can_be_retried_after_data_arrives(run, warehouse, bucket):
    command = f"resume --dates {D1} --run-name nightly BUCKET WAREHOUSE"
    assert run(command) == 1
    write_raw_file(bucket, D1, "a.jsonl", {"id": 1})
    assert run(command) == 0
    assert warehouse.mart("daily_counts").read().collect() == [(D1, None, 1)]


def test_repair_and_export(run, spark, warehouse, tmp_path):
    warehouse.snapshot.overwrite(snapshot_rows(spark, [("a", D1, "x"), ("a", D1, "y")]))
    assert run(f"repair --dates {D1} WAREHOUSE") == 0
    assert run(f"export --dates {D1} WAREHOUSE OUTPUT") == 0
    assert collect_statuses(csv_table(spark, str(tmp_path / "output")).read()) == [
        ("a", D1, "y")
    ]
    assert warehouse.mart("daily_counts").read().collect() == [(D1, "y", 1)]


def test_quarantine_stores_source_location_text_and_reason(
    run, spark, bucket, tmp_path
):
    write_raw_file(bucket, D1, "a.jsonl", {"id": 1}, "", "[]")
    assert run(f"quarantine --dates {D1} BUCKET OUTPUT") == 0
    quarantined_rows = spark.read.parquet(str(tmp_path / "output")).collect()
    assert quarantined_rows == [
        (f"raw/manga/load_date={D1}/a.jsonl", 3, "[]", "not_object", D1)
    ]


def test_audit_runs_on_archived_raw_files(run, spark, bucket, tmp_path):
    three_days_later = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc).timestamp()
    os.utime(
        write_raw_file(bucket, D1, "a.jsonl", {"id": 1}),
        (three_days_later, three_days_later),
    )
    assert run(f"archive --dates {D1} {D2} BUCKET WAREHOUSE") == 0
    assert run("query landing_delays DATA OUTPUT") == 0
    delays = spark.read.parquet(str(tmp_path / "output")).collect()
    assert delays == [(D1, 1, 1, dt.datetime(2024, 3, 4), 48.0)]


def test_malformed_date_is_usage_error(run):
    with pytest.raises(SystemExit):
        run("load --dates 2024-3-1 BUCKET WAREHOUSE")
