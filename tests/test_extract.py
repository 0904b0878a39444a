"""Tests for the live API source and extract job against mock endpoints. All responses are synthetic."""

import email.utils
import json
import time
from types import SimpleNamespace

import pytest
import requests
from pyspark.errors import PythonException

from shelfline.plans.daily import run_daily
from shelfline.plans.extract import count_landed, extract
from shelfline.sources import live_api, objects
from shelfline.sources.live_api import ApiResponse, Fetcher, PageClient
from shelfline.sources.paged_api import PagedApi, RecordedApi
from shelfline.sources.paging import ExtractError, RetryPolicy
from tests.helpers import D1, files_under, write_raw_file

PAGE = {
    "run_id": 1,
    "page_offset": 4,
    "page_size": 2,
    "primary_url": "p",
    "fallback_url": "f",
}


def make_page_response(*ids):
    return ApiResponse(
        200, json.dumps({"data": [{"z": "é😀", "id": key} for key in ids]}, indent=1)
    )


def make_mock_api(responses, default=ApiResponse(500), **limits):
    """Build a mock API with page size 2 that looks up ``responses`` by URL and offset."""

    def connect():
        return lambda url, parameters, timeout: responses.get(
            (url, parameters["offset"]), default
        )

    fetcher = Fetcher(2, 1000, first_wave_pages=2, connect=connect, **limits)
    return PagedApi("p", "f", 2, RetryPolicy(backoff_factor=0), fetcher)


@pytest.fixture
def clock(monkeypatch):
    """Provide a fake clock that advances only when the client sleeps."""
    state = SimpleNamespace(now=0.0)
    state.monotonic = lambda: state.now
    state.sleep = lambda seconds: setattr(state, "now", state.now + seconds)
    monkeypatch.setattr(live_api, "time", state)
    return state


def get_request_times(clock, responses, policy=RetryPolicy(), interval=0.0):
    """Fetch one page and return the URL and time of each request."""
    responses, request_log = iter(responses), []

    def transport(url, parameters, timeout):
        assert (parameters, timeout) == (
            {"limit": 2, "offset": 4},
            policy.timeout_seconds,
        )
        request_log.append((url, round(clock.now, 6)))
        return next(responses)

    assert len(list(PageClient(transport, policy, interval).fetch(PAGE))) == len(
        request_log
    )
    return request_log


def test_retries_back_off_and_then_fail_over(clock):
    responses = [
        ApiResponse(503),
        ApiResponse(),
        ApiResponse(502),
        ApiResponse(500),
        make_page_response(),
    ]
    times = get_request_times(clock, responses, RetryPolicy(retries=3))
    assert times == [("p", 0), ("p", 0), ("p", 1.6), ("p", 4.8), ("f", 4.8)]


def test_throttled_client_honours_retry_after(clock):
    assert get_request_times(
        clock, [ApiResponse(429, "", 7), make_page_response()]
    ) == [("p", 0), ("p", 7)]


@pytest.mark.parametrize(
    "answer",
    [ApiResponse(404, "{}"), ApiResponse(200, "<html>"), ApiResponse(200, "[NaN]")],
)
def test_non_retryable_response_fails_over_within_rate_limit(clock, answer):
    assert get_request_times(clock, [answer, make_page_response()], interval=0.25) == [
        ("p", 0),
        ("f", 0.25),
    ]


@pytest.mark.parametrize(
    ("answer", "goes_on"),
    [(make_page_response(1, 2), 1), (make_page_response(1), 0), (ApiResponse(), 0)],
)
def test_client_stops_paginating_run_after_partial_or_failed_page(
    clock, answer, goes_on
):
    client = PageClient(lambda *args: answer, RetryPolicy(), 0)
    assert list(client.fetch(PAGE))
    assert len(list(client.fetch(PAGE | {"page_offset": 8}))) == goes_on
    assert list(client.fetch(PAGE | {"run_id": 2}))


def test_http_transport_handles_responses_and_timeouts(monkeypatch):
    def mock_get(session, url, params, timeout):
        if url == "silent":
            raise requests.Timeout
        content = '\ufeff["é"]'.encode()
        return SimpleNamespace(
            status_code=429, headers={"Retry-After": "3"}, content=content
        )

    monkeypatch.setattr(requests.Session, "get", mock_get)
    transport = live_api.http_transport()
    assert transport("busy", {}, 1) == ApiResponse(429, '["é"]', 3)
    assert transport("silent", {}, 1) == ApiResponse()


def test_http_transport_honours_charset_and_retry_after_date(monkeypatch):
    headers = {
        "Content-Type": "application/json; charset=windows-1251",
        "Retry-After": email.utils.formatdate(time.time() + 100, usegmt=True),
    }
    response = SimpleNamespace(
        status_code=503, headers=headers, content="Луна".encode("cp1251")
    )
    monkeypatch.setattr(requests.Session, "get", lambda *args, **kwargs: response)
    assert live_api.http_transport()("busy", {}, 1) == (
        503,
        "Луна",
        pytest.approx(100, abs=5),
    )


def test_rejects_invalid_options():
    for factory in (
        PagedApi,
        lambda: PagedApi("p", page_size=0),
        lambda: RetryPolicy(retries=-1),
    ):
        with pytest.raises(ValueError):
            factory()


def test_scan_fails_over_per_page_and_ignores_data_after_last_page(spark):
    responses = {
        ("p", 0): make_page_response(1, 2),
        ("f", 2): make_page_response(3, 4),
        ("p", 4): make_page_response(5),
        ("p", 6): make_page_response(6, 7),
    }
    actual = (
        make_mock_api(responses).read(spark).select("record_id", "endpoint").collect()
    )
    assert dict(actual) == dict.fromkeys("125", "primary") | dict.fromkeys(
        "34", "fallback"
    )


def test_scan_reports_the_last_error(spark):
    with pytest.raises(ExtractError, match="offset 2: fallback: HTTP 500"):
        make_mock_api({("p", 0): make_page_response(1, 2)}).read(spark)


def test_scan_fails_at_max_pages_when_server_ignores_offset(spark):
    with pytest.raises(ExtractError, match="max_pages = 2"):
        make_mock_api({}, default=make_page_response(1, 2), max_pages=2).read(spark)


def test_extract_keeps_existing_files_and_writes_ordered_unescaped_records(
    zone, bucket
):
    existing_file = write_raw_file(bucket, D1, "manga_20240101_000000.jsonl", {"id": 0})
    api = make_mock_api(
        {("p", 0): make_page_response(2, 1), ("f", 2): ApiResponse(400, "")}
    )
    [run] = extract(zone, api, D1).collect()
    assert run.outcome == "landed"
    assert run.run_key.startswith(
        f"raw/manga/load_date={D1}/manga_{run.started_at:%Y%m%d_%H%M%S}"
    )
    part_file = bucket / run.run_key / "part-0000000000.jsonl"
    assert files_under(bucket) == {
        existing_file: b'{"id": 0}',
        part_file: '{"z":"é😀","id":2}\n{"z":"é😀","id":1}\n'.encode(),
    }


def test_extract_splits_into_part_files_and_replay_is_idempotent(spark, zone, bucket):
    mock_api = make_mock_api(
        {("p", 0): make_page_response(1, 2), ("p", 2): make_page_response(3)}
    )
    api = RecordedApi(*mock_api.fetch(spark, D1))
    extract(zone, api, D1, records_per_file=2)
    [run] = count_landed(zone, extract(zone, api, D1, records_per_file=2), D1).collect()
    parts = [content for _, content in sorted(files_under(bucket).items())]
    assert [[json.loads(line)["id"] for line in part.split()] for part in parts] == [
        [1, 2],
        [3],
    ]
    assert run.n_records == 3


def test_failed_or_interrupted_run_leaves_no_files(zone, bucket, monkeypatch):
    [run] = extract(
        zone, make_mock_api({("p", 0): make_page_response(1, 2)}), D1
    ).collect()
    assert (run.outcome, run.load_date) == ("failed", D1)

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(objects, "publish", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        extract(zone, make_mock_api({("p", 0): make_page_response(1)}), D1)
    assert not files_under(bucket)


def test_partially_published_run_is_not_visible_to_readers(spark, zone, bucket):
    mock_api = make_mock_api(
        {("p", 0): make_page_response(1, 2), ("p", 2): make_page_response(3)}
    )
    api = RecordedApi(*mock_api.fetch(spark, D1))
    original_entries = objects._entries

    def fail_after_first_entry(*args):
        for entry in original_entries(*args):
            yield entry
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        PythonException, match="power cut"
    ):
        patch.setattr(objects, "_entries", fail_after_first_entry)
        extract(zone, api, D1, records_per_file=2)
    assert len(list(bucket.rglob("*.jsonl"))) == 1
    assert zone.read_lines(D1).isEmpty() and zone.list_objects().isEmpty()
    extract(zone, api, D1, records_per_file=2)
    assert zone.read_lines(D1).count() == 3


def test_extract_preserves_numeric_literals(warehouse, zone):
    records = [
        '{"x":1.10}',
        '{"x":1.1}',
        '{"id":1e400,"status":1E+999}',
        "2.50",
        '"1.0 \\" 2.0"',
    ]
    records.append('{"a":[-0,-0.0,12345678901234567890.125,{"b":-7}],"1.50":"1.50"}')
    responses = {
        ("p", 0): ApiResponse(200, f'{{"data": [{" , ".join(records)}]}}'),
        ("p", 2): make_page_response(),
    }
    run_daily(warehouse, zone, make_mock_api(responses), D1)
    assert [
        row.line for row in sorted(zone.read_numbered_lines(D1).collect())
    ] == records
    assert warehouse.mart("daily_counts").read().collect() == [(D1, None, 4)]
