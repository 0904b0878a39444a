"""Reference implementations of the request log queries, replaying each run page by page."""

import datetime as dt
import itertools
import json
from collections import Counter
from functools import cache

from tests.brute_force.records import (
    INVALID,
    first,
    ids,
    inside,
    json_type,
    parse,
    scalars,
)
from tests.brute_force.tables import group_by, n_distinct, pick, values

KEY = ("run_id", "endpoint", "page_offset", "attempt")


class _NumberLiteral(str):
    """The original text of a JSON number with a fraction or an exponent."""


def reformat_json(json_text):
    """Reformat JSON with Python's spacing and escapes, preserving numbers and member order."""
    return _serialize_json(json.loads(json_text, parse_float=_NumberLiteral))


def _serialize_json(value):
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                f"{_serialize_json(k)}: {_serialize_json(v)}" for k, v in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ", ".join(map(_serialize_json, value)) + "]"
    return str(value) if isinstance(value, _NumberLiteral) else json.dumps(value)


@cache
def _requests(tables):
    return {values(row, *KEY): row for row in tables.api_responses}


def _records(request):
    """Return the records in a response, or None if the request failed or the JSON is invalid."""
    if request["http_status"] is None or request["http_status"] >= 400:
        return None
    match parse(request["body"], parse_float=_NumberLiteral):
        case {"data": None}:
            return []
        case {"data": list(records)} | list(records):
            return records
        case {"data": record} | record:
            return None if record is INVALID else [record]


def _final_response(tables, run, endpoint, offset):
    attempts = [
        _requests(tables).get((run["run_id"], endpoint, offset, n)) for n in (1, 2, 3)
    ]
    retryable = (None, 429, 500, 502, 503, 504)
    responses = [
        request
        for request in attempts
        if request and request["http_status"] not in retryable
    ]
    return first(responses) if run[f"{endpoint}_url"] else None


def _page(tables, run, offset):
    """Return the outcome, serving endpoint and records for a page."""
    responses = {
        name: _final_response(tables, run, name, offset)
        for name in ("primary", "fallback")
    }
    for endpoint, response in responses.items():
        if response and _records(response) is not None:
            return "page", endpoint, _records(response)
    if responses["fallback"] and responses["fallback"]["http_status"] == 400:
        return "end", "fallback", []
    return "failed", None, None


def _record_rows(records):
    return [
        {
            "position": n,
            "record_id": first(scalars([inside(record).get("id")])),
            "value": record,
        }
        for n, record in enumerate(records, start=1)
    ]


def simulate_run(tables, run):
    """Replay an extract run and return its outcome, last offset and record rows."""
    if not run["primary_url"] and not run["fallback_url"]:
        return "unconfigured", 0, []
    rows = []
    for offset in itertools.count(0, run["page_size"]):
        outcome, endpoint, records = _page(tables, run, offset)
        if outcome == "failed":
            return outcome, offset, []
        page_metadata = pick(run, "run_id", page_offset=offset, endpoint=endpoint)
        rows += [page_metadata | row for row in _record_rows(records)]
        if len(records) < run["page_size"]:
            return "landed", offset, rows


def landed_lines(tables):
    """Return the raw lines written by all runs, with keys that sort in ingestion order."""
    return [
        {
            "object_key": (run["started_at"].replace(microsecond=0), run["run_id"]),
            "line_no": line_no,
            "load_date": run["load_date"],
            "line": _serialize_json(row["value"]),
        }
        for run in tables.extract_runs
        for line_no, row in enumerate(simulate_run(tables, run)[2], start=1)
    ]


def rest_paged_scan(tables):
    columns = ("run_id", "page_offset", "position", "endpoint", "record_id")
    for run in tables.extract_runs:
        for row in simulate_run(tables, run)[2]:
            yield pick(row, *columns, record=_serialize_json(row["value"]))


def rest_failover_scan(tables):
    runs = {run["run_id"]: run for run in tables.extract_runs}
    for (run_id, offset), rows in group_by(
        tables.api_responses, "run_id", "page_offset"
    ).items():
        if run_id in runs:
            outcome, endpoint, records = _page(tables, runs[run_id], offset)
            page = pick(
                rows[0], "run_id", "page_offset", outcome=outcome, served_by=endpoint
            )
            yield page | {"n_records": None if records is None else len(records)}


def unwrap_envelope(tables):
    for request in _requests(tables).values():
        for row in _record_rows(_records(request) or []):
            record = {
                "json_type": json_type(row["value"]),
                "record": _serialize_json(row["value"]),
            }
            yield pick(request | row, *KEY, "position", "record_id") | record


def extract_to_raw(tables):
    for run in tables.extract_runs:
        outcome, _, rows = simulate_run(tables, run)
        metadata = pick(
            run, "run_id", "load_date", run_stamp=f"{run['started_at']:%Y%m%d_%H%M%S}"
        )
        yield metadata | {"outcome": outcome, "n_records": len(rows)}


def failed_runs(tables):
    for run in tables.extract_runs:
        outcome, offset, _ = simulate_run(tables, run)
        if outcome != "landed":
            yield pick(run, "run_id", "load_date", outcome=outcome, last_offset=offset)


def paging_overlap(tables):
    for run in tables.extract_runs:
        if rows := simulate_run(tables, run)[2]:
            id_offsets = {
                (first(ids(row["value"])), row["page_offset"]) for row in rows
            }
            fallback_rows = group_by(rows, "endpoint")["fallback"]
            pages_per_id = Counter(
                manga_id for manga_id, _ in id_offsets if manga_id is not None
            )
            yield {
                "run_id": run["run_id"],
                "n_records": len(rows),
                "n_pages": n_distinct(rows, "page_offset"),
                "n_fallback_pages": n_distinct(fallback_rows, "page_offset"),
                "n_ids": len(pages_per_id),
                "n_overlapping_ids": sum(
                    n_pages > 1 for n_pages in pages_per_id.values()
                ),
            }


def stream_endpoint_errors(tables):
    slide = dt.timedelta(minutes=15)
    windowed = [
        request
        | {"window_start": ts - (ts - dt.datetime.min) % slide - n_slides * slide}
        for request in _requests(tables).values()
        for ts in [request["requested_at"]]
        for n_slides in range(4)
    ]
    for rows in group_by(windowed, "window_start", "endpoint").values():
        failed = sum(
            row["http_status"] is None or row["http_status"] >= 400 for row in rows
        )
        counts = {
            "n_requests": len(rows),
            "n_failed": failed,
            "failure_rate": failed / len(rows),
        }
        yield pick(rows[0], "window_start", "endpoint") | counts


def stream_failover_delay(tables):
    for (run_id, endpoint, offset, attempt), primary in _requests(tables).items():
        fallback = _requests(tables).get((run_id, "fallback", offset, 1))
        if (endpoint, attempt) == ("primary", 1) and fallback:
            delay = fallback["requested_at"] - primary["requested_at"]
            if dt.timedelta() <= delay <= dt.timedelta(minutes=10):
                yield pick(primary, "run_id", "page_offset") | {
                    "primary_status": primary["http_status"],
                    "fallback_status": fallback["http_status"],
                    "delay_ms": delay // dt.timedelta(milliseconds=1),
                }
