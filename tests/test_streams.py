"""Tests that streaming results are unaffected by late data, duplicates and mid-batch crashes."""

import datetime as dt
import time

import pytest
from pyspark.errors import StreamingQueryException

from shelfline import schemas
from shelfline.streaming.arrivals import LoadOnArrival
from shelfline.streaming.landed_lines import (
    NewTitles,
    RecordVersions,
    StatusChanges,
    StatusCounts,
)
from shelfline.streaming.replay import deliver
from shelfline.streaming.request_log import EndpointErrors, FailoverDelay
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

# One second before the daylight saving time gap in the test session's time zone.
BASE_TIMESTAMP = dt.datetime(2024, 3, 10, 1, 59, 59)


def inject_crash_before_commit(job):
    """Make the job fail after writing its next micro-batch but before the checkpoint commit."""

    def store_then_fail(batch_df, batch_id):
        del job.store
        job.store(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.store = store_then_fail
    return pytest.raises(StreamingQueryException, match="power cut")


def run_with_crash(job, first_df, second_df):
    deliver(job, first_df)
    with inject_crash_before_commit(job):
        deliver(job, second_df)
    job.catch_up(
        job.spark.readStream.schema(first_df.schema).parquet(f"{job.location}/inbox")
    )


def titles(*id_status_pairs):
    return [{"id": manga_id, "status": status} for manga_id, status in id_status_pairs]


def make_request_log_df(spark, *requests):
    rows = [
        (
            1,
            endpoint,
            offset,
            1,
            BASE_TIMESTAMP + dt.timedelta(seconds=seconds),
            None,
            status,
            None,
        )
        for endpoint, offset, seconds, status in requests
    ]
    return spark.createDataFrame(rows, schemas.REQUEST_LOG)


def test_versions_and_rejected_records_are_written_exactly_once(spark, tmp_path):
    job = RecordVersions(spark, str(tmp_path))
    first_df = raw_lines(spark, {D2: [*titles("ax", "ax"), "{cut"]})
    run_with_crash(
        job, first_df, raw_lines(spark, {D1: [*titles("ax", "ay"), "[]", " "]})
    )
    versions = job.versions.read().select("manga_id", "status").collect()
    assert sorted(versions) == [("a", "x"), ("a", "y")]
    rejected = (
        job.quarantine.read().select("load_date", "line_no", "line", "reason").collect()
    )
    assert sorted(rejected) == [
        (D1, 3, "[]", "not_object"),
        (D2, 3, "{cut", "malformed"),
    ]


def test_status_counts_apply_updates_and_ignore_late_records(spark, tmp_path):
    job = StatusCounts(spark, str(tmp_path))
    first_df = raw_lines(spark, {D2: titles("ax", "by")})
    run_with_crash(
        job, first_df, raw_lines(spark, {D1: titles("bz"), D3: titles("ay")})
    )
    assert job.counts.read().collect() == [("y", 2)]


def test_alerts_track_status_changes_across_chunks_and_batches(spark, tmp_path):
    job = StatusChanges(spark, str(tmp_path))
    job.lines_per_piece = 2
    second_df = raw_lines(
        spark, {D2: titles("aY", "az", "a ", "ax"), D3: titles("ay", "by")}
    )
    run_with_crash(job, raw_lines(spark, {D1: titles("ax", "ay", "bx")}), second_df)
    alerts = sorted(job.alerts.read().collect())
    transitions = [row.manga_id + row.old_status + row.new_status for row in alerts]
    assert transitions == ["axy", "ayz", "azx", "axy", "bxy"]


@pytest.mark.parametrize("job_type", [StatusCounts, StatusChanges])
def test_incremental_batch_writes_only_changed_titles(spark, tmp_path, job_type):
    job = job_type(spark, str(tmp_path))
    deliver(job, raw_lines(spark, {D1: titles("ax", "bx", "cx")}))
    deliver(job, raw_lines(spark, {D2: titles("ax", "by")}))
    assert job.status_log.read(1).collect() == [("b", "y", 1)]


def test_new_titles_are_counted_once_with_earliest_timestamp(spark, tmp_path):
    job = NewTitles(spark, str(tmp_path), snapshot_rows(spark, [("7", D3, None)] * 2))
    first_df = raw_lines(spark, {D2: [{"id": 7}, {"id": 8}]})
    run_with_crash(job, first_df, raw_lines(spark, {D1: [{"uuid": "8"}, {}]}))
    assert job.titles().collect() == [("8", dt.datetime(2024, 3, 1, 23), D1, 2)]


def test_duplicate_request_is_counted_once_per_window(spark, tmp_path):
    job = EndpointErrors(spark, str(tmp_path))
    timeout = ("primary", 0, 0, None)
    run_with_crash(
        job,
        make_request_log_df(spark, timeout),
        make_request_log_df(spark, timeout, ("primary", 5, -1, 200)),
    )
    window_starts = [dt.datetime(2024, 3, 10, 1, minute) for minute in (0, 15, 30, 45)]
    assert sorted(job.rates().collect()) == [
        (start, "primary", 2, 1, 0.5) for start in window_starts
    ]


def test_failover_requests_are_joined_once_regardless_of_arrival_order(spark, tmp_path):
    job = FailoverDelay(spark, str(tmp_path))
    pair = [("primary", 0, 3000, 500), ("fallback", 0, 3600, 200)]
    first_df = make_request_log_df(
        spark, *pair, ("fallback", 5, 3602.0019, None), ("fallback", 9, 601, 200)
    )
    second_df = make_request_log_df(
        spark, *pair, ("primary", 5, 3600, 404), ("primary", 9, 0, 404)
    )
    run_with_crash(job, first_df, second_df)
    actual = sorted(job.delays.read().collect())
    assert actual == [(1, 0, 500, 200, 600_000), (1, 5, 404, None, 2001)]


def test_files_are_loaded_in_key_order_regardless_of_arrival_order(
    warehouse, zone, bucket
):
    job = LoadOnArrival(warehouse, zone, ["daily_counts"])
    write_raw_file(bucket, D1, "2.jsonl", *titles("ay"))
    write_raw_file(bucket, D2, "empty.jsonl")
    with inject_crash_before_commit(job):
        job.watch().awaitTermination()
    write_raw_file(bucket, D1, "1.jsonl", *titles("ax", "by"))
    write_raw_file(bucket, D3, "1.jsonl.tmp", *titles("cx"))
    job.watch().awaitTermination()
    assert collect_statuses(warehouse.snapshot.read()) == [
        ("a", D1, "y"),
        ("b", D1, "y"),
    ]
    assert warehouse.mart("daily_counts").read().collect() == [(D1, "y", 2)]


def test_only_new_files_are_parsed_and_rerun_is_noop(warehouse, zone, bucket):
    job = LoadOnArrival(warehouse, zone, [])
    original_read_files = zone.read_files
    file_counts = []
    zone.read_files = lambda files: file_counts.append(
        files.count()
    ) or original_read_files(files)
    for name, id_status_pair in (("1.jsonl", "ax"), ("_2.jsonl", "by")):
        write_raw_file(bucket, D1, name, *titles(id_status_pair))
        job.watch().awaitTermination()
    files_before = files_under(warehouse.snapshot.location)
    job.watch().awaitTermination()
    assert (
        file_counts == [1, 1]
        and files_under(warehouse.snapshot.location) == files_before
    )
    assert collect_statuses(warehouse.snapshot.read()) == [
        ("a", D1, "x"),
        ("b", D1, "y"),
    ]


def test_running_stream_loads_hidden_file(warehouse, zone, bucket):
    job = LoadOnArrival(warehouse, zone, [])
    query = job.watch(every="1 second")
    deadline = time.monotonic() + 120

    def wait_until(is_done):
        while not is_done() and time.monotonic() < deadline:
            query.awaitTermination(1)

    try:
        wait_until(lambda: query.lastProgress)
        write_raw_file(bucket, D1, "_late.jsonl", *titles("ax"))
        wait_until(job.files.dates)
    finally:
        query.stop()
    assert collect_statuses(warehouse.snapshot.read()) == [("a", D1, "x")]
