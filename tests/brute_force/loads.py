"""Reference implementations of the load jobs, processing in-memory lists row by row."""

import datetime as dt
import re
from codecs import BOM_UTF8
from decimal import ROUND_HALF_UP, Decimal

from tests.brute_force import api
from tests.brute_force.records import VALUES, normalize_records
from tests.brute_force.tables import group_by, n_distinct, pick, values

KEY = ("manga_id", "load_date")


def _folder_date(object_key):
    match = re.fullmatch(r"raw/manga/load_date=(\d{4}-\d\d-\d\d)/.*\.jsonl", object_key)
    try:
        return match and dt.date.fromisoformat(match[1])
    except ValueError:
        return None


def _decode_line(line):
    try:
        return line.decode()
    except UnicodeDecodeError:
        return None


def scan_raw_partition(tables):
    return [
        pick(
            file, "object_key", line_no=line_no, load_date=date, line=_decode_line(line)
        )
        for file in tables.raw_files
        if (date := _folder_date(file["object_key"]))
        for line_no, line in enumerate(
            file["content"].removeprefix(BOM_UTF8).splitlines(), 1
        )
        if line.strip(b" \t")
    ]


def _latest_records_by_key(lines):
    sorted_rows = sorted(
        normalize_records(lines), key=lambda row: values(row, "object_key", "line_no")
    )
    return {values(row, *KEY): pick(row, *KEY, *VALUES) for row in sorted_rows}


def merge_snapshot(snapshot, lines):
    updates = _latest_records_by_key(lines)
    merged = []
    for row in snapshot:
        update = updates.get(values(row, *KEY))
        action = (
            "kept" if update is None else "unchanged" if update == row else "updated"
        )
        merged.append((update or row) | {"action": action})
    new_keys = updates.keys() - group_by(snapshot, *KEY)
    return merged + [updates[key] | {"action": "inserted"} for key in new_keys]


def _mean_year(rows):
    years = [row["year"] for row in rows if row["year"]]
    if not years:
        return None
    return (Decimal(sum(years)) / len(years)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _marts(snapshot):
    null_columns = dict.fromkeys(("year", "count_manga", "avg_year"))
    for rows in group_by(snapshot, "load_date", "year", "status").values():
        group = pick(rows[0], "load_date", "year", "status")
        yield null_columns | group | {"mart": "summary", "count_manga": len(rows)}
    for rows in group_by(snapshot, "load_date", "status").values():
        group = null_columns | pick(rows[0], "load_date", "status")
        yield group | {"mart": "daily_counts", "count_manga": len(rows)}
        yield group | {"mart": "avg_year", "avg_year": _mean_year(rows)}


def stage_batch(tables):
    records_by_key = group_by(normalize_records(tables.raw_lines), *KEY)
    for key, row in _latest_records_by_key(tables.raw_lines).items():
        yield row | {"n_records": len(records_by_key[key])}


def upsert_snapshot(tables):
    return merge_snapshot(tables.ods_manga, tables.raw_lines)


def load_snapshot(tables):
    rows = merge_snapshot(tables.ods_manga, scan_raw_partition(tables))
    return [pick(row, *KEY, *VALUES) for row in rows]


def load_on_arrival(tables):
    dates = group_by(normalize_records(scan_raw_partition(tables)), "load_date")
    for (date, status), rows in group_by(
        load_snapshot(tables), "load_date", "status"
    ).items():
        if date in dates:
            group = {"load_date": date, "status": status}
            yield group | {"count_manga": len(rows), "avg_year": _mean_year(rows)}


def daily_run(tables):
    return _marts(merge_snapshot([], api.landed_lines(tables)))


def backfill_range(tables):
    rows = upsert_snapshot(tables)
    return _marts(
        [row for row in rows if "2024-02-28" <= str(row["load_date"]) <= "2024-03-15"]
    )


def reconcile(tables):
    for date, rows in group_by(
        merge_snapshot([], tables.raw_lines), "load_date"
    ).items():
        yield dict.fromkeys(
            ("snapshot_rows", "summary_total", "daily_total"), len(rows)
        ) | {
            "load_date": date,
            "summary_rows": n_distinct(rows, "year", "status"),
            "avg_rows": n_distinct(rows, "status"),
        }


def reload_late_dates(tables):
    for date, lines in group_by(tables.raw_lines, "load_date").items():
        on_time = [line for line in lines if (line["landed_at"].date() - date).days < 2]
        if len(on_time) < len(lines):
            before, after = _latest_records_by_key(on_time), _latest_records_by_key(
                lines
            )
            yield {
                "load_date": date,
                "n_late_lines": len(lines) - len(on_time),
                "rows_before": len(before),
                "rows_after": len(after),
                "n_changed": sum(before[key] != after[key] for key in before),
            }
