"""Reference implementations of the raw archive queries."""

import itertools
from collections import Counter

from tests.brute_force.records import (
    VALUES,
    describe_lines,
    parse_records_with_id,
    ids,
    inside,
    json_type,
    parse_records,
    field_candidates,
    strings,
)
from tests.brute_force.tables import group_by, n_distinct, pick, values


def make_record_query(*columns):
    """Build a query that selects each record's object key, line number and ``columns``."""
    return lambda tables: [
        pick(row, "object_key", "line_no", *columns)
        for row in parse_records(tables.raw_lines)
    ]


def parse_json_lines(tables):
    for row in describe_lines(tables.raw_lines):
        n_members = len(row["record"]) if "record" in row else None
        yield pick(
            row, "object_key", "line_no", "load_date", "verdict", n_members=n_members
        )


def batch_row_count(tables):
    for date, rows in group_by(describe_lines(tables.raw_lines), "load_date").items():
        verdict_counts = Counter(row["verdict"] for row in rows)
        yield {
            "load_date": date,
            "n_objects": n_distinct(rows, "object_key"),
            "n_lines": len(rows),
            "n_blank": verdict_counts["blank"],
            "n_records": verdict_counts["record"],
            "n_rejected": verdict_counts["malformed"] + verdict_counts["not_object"],
            "loadable": verdict_counts["record"] > 0,
        }


def coercion_audit(tables):
    for date, rows in group_by(parse_records(tables.raw_lines), "load_date").items():
        for column, source_column in (
            ("year", "year_text"),
            ("updated_at", "updated_text"),
        ):
            non_null_rows = [row for row in rows if row[source_column] is not None]
            failed_casts = [
                row[source_column] for row in non_null_rows if row[column] is None
            ]
            yield {
                "load_date": date,
                "column_name": column,
                "n_sent": len(non_null_rows),
                "n_lost": len(failed_casts),
                "lost_example": max(failed_casts, default=None),
            }


def _latest_records(tables):
    for rows in group_by(parse_records_with_id(tables.raw_lines), "manga_id").values():
        yield max(
            rows, key=lambda row: values(row, "load_date", "object_key", "line_no")
        )


def tag_bridge(tables):
    links = [
        pick(row, "manga_id", tag_name=name, position=row["tag_names"].index(name) + 1)
        for row in _latest_records(tables)
        for name in set(row["tag_names"])
    ]
    counts = Counter(link["tag_name"] for link in links)
    return [link | {"n_titles": counts[link["tag_name"]]} for link in links]


def record_schema_drift(tables):
    seen_fields = set()
    for date, rows in sorted(
        group_by(parse_records(tables.raw_lines), "load_date").items()
    ):
        counts = Counter(
            (level, name, json_type(value))
            for row in rows
            for level, path in (("top", ()), ("attributes", ("attributes",)))
            for name, value in inside(row["record"], *path).items()
        )
        for field, count in counts.items():
            yield dict(zip(("level", "member", "json_type"), field, strict=True)) | {
                "load_date": date,
                "n_records": count,
                "share": count / len(rows),
                "is_new": field not in seen_fields,
            }
        seen_fields.update(counts)


def title_language_coverage(tables):
    language_rows = []
    for rows in group_by(
        parse_records_with_id(tables.raw_lines), "load_date", "manga_id"
    ).values():
        titles = [
            inside(title)
            for row in rows
            for title in field_candidates(row["record"], "title")
        ]
        languages = {
            code for title in titles for code in title if any(strings([title[code]]))
        }
        language_rows += [
            rows[0] | {"language": code, "of": len(languages)} for code in languages
        ]
    for rows in group_by(language_rows, "load_date", "language").values():
        n_only = sum(row["of"] == 1 for row in rows)
        yield pick(rows[0], "load_date", "language", n_titles=len(rows), n_only=n_only)


def conflicting_records(tables):
    for rows in group_by(
        parse_records(tables.raw_lines), "manga_id", "load_date"
    ).values():
        if differing_columns := [name for name in VALUES if n_distinct(rows, name) > 1]:
            yield pick(rows[0], "manga_id", "load_date") | {
                "n_records": len(rows),
                "n_versions": n_distinct(rows, *VALUES),
                "n_objects": n_distinct(rows, "object_key"),
                "differing_columns": ",".join(differing_columns),
            }


def stale_update_audit(tables):
    history = {}
    for row in tables.ods_manga:
        if row["updated_at"]:
            history.setdefault(row["manga_id"], set()).add(
                values(row, "load_date", "updated_at")
            )
    for row in parse_records(tables.raw_lines):
        timestamps = [
            ts
            for date, ts in history.get(row["manga_id"], ())
            if date <= row["load_date"]
        ]
        if timestamps and row["updated_at"] and row["updated_at"] < max(timestamps):
            columns = ("object_key", "line_no", "manga_id", "load_date", "updated_at")
            yield pick(row, *columns, known_updated_at=max(timestamps))


def components(groups):
    """Merge overlapping groups and map each member to its connected component."""
    component_by_member = {}
    for group in groups:
        merged = set(group).union(
            *(component_by_member.get(member, ()) for member in group)
        )
        component_by_member.update(dict.fromkeys(merged, merged))
    return component_by_member


def link_id_aliases(tables):
    groups = {
        tuple(filter(None, ids(row["record"])))
        for row in parse_records(tables.raw_lines)
    }
    for alias, group in components(groups).items():
        yield {"alias": alias, "canonical_id": min(group), "group_size": len(group)}


def link_works_by_title(tables):
    groups = {}
    for row in parse_records_with_id(tables.raw_lines):
        titles = field_candidates(row["record"], "title")
        texts = strings(
            titles + [text for title in titles for text in inside(title).values()]
        )
        normalized_titles = {text.strip(" ").lower() for text in texts} - {""}
        match_keys = [
            (title, row["year"])
            for title in normalized_titles
            if (row["year"] or 0) > 0
        ]
        for key in [row["manga_id"], *match_keys] if row["manga_id"] else []:
            groups.setdefault(key, set()).add(row["manga_id"])
    for manga_id, component in components(groups.values()).items():
        yield {"manga_id": manga_id, "work_id": min(component), "n_ids": len(component)}


def stream_record_versions(tables):
    versions = group_by(parse_records(tables.raw_lines), "manga_id", *VALUES)
    return [pick(rows[0], "manga_id", *VALUES) for rows in versions.values()]


def stream_status_counts(tables):
    counts = Counter(row["status"] for row in _latest_records(tables))
    return [{"status": status, "n_titles": count} for status, count in counts.items()]


def stream_status_changes(tables):
    rows = [
        row | {"new_status": (row["status"] or "").strip(" ").lower()}
        for row in parse_records_with_id(tables.raw_lines)
    ]
    rows.sort(key=lambda row: values(row, "landed_at", "object_key", "line_no"))
    for history in group_by(
        [row for row in rows if row["new_status"]], "manga_id"
    ).values():
        for previous, row in itertools.pairwise(history):
            if previous["new_status"] != row["new_status"]:
                columns = (
                    "object_key",
                    "line_no",
                    "manga_id",
                    "landed_at",
                    "new_status",
                )
                yield pick(row, *columns, old_status=previous["new_status"])


def stream_new_titles(tables):
    snapshot_by_id = group_by(tables.ods_manga, "manga_id")
    for manga_id, rows in group_by(
        parse_records_with_id(tables.raw_lines), "manga_id"
    ).items():
        if manga_id not in snapshot_by_id:
            yield {
                "manga_id": manga_id,
                "first_landed_at": min(row["landed_at"] for row in rows),
                "first_load_date": min(row["load_date"] for row in rows),
                "n_records": len(rows),
            }


def consolidate_works(tables):
    work_id_by_alias = {
        row["alias"]: row["canonical_id"] for row in link_id_aliases(tables)
    }
    sorted_rows = sorted(
        parse_records(tables.raw_lines),
        key=lambda row: values(row, "load_date", "object_key", "line_no"),
    )
    rows_by_work = {}
    for row in sorted_rows:
        for work_id in {
            work_id_by_alias[alias] for alias in ids(row["record"]) if alias
        }:
            rows_by_work.setdefault(work_id, []).append(row)
    for work_id, rows in rows_by_work.items():
        columns = ("title", "status", "last_chapter", "year", "tags")
        yield {
            name: next((r[name] for r in rows[::-1] if r[name]), None)
            for name in columns
        } | {
            "work_id": work_id,
            "updated_at": max(
                filter(None, (row["updated_at"] for row in rows)), default=None
            ),
            "first_seen": rows[0]["load_date"],
            "last_seen": rows[-1]["load_date"],
            "n_ids": len({row["manga_id"] for row in rows} - {""}),
            "n_records": len(rows),
        }


def purge_titles(tables):
    purge_ids = {
        row["manga_id"] for row in tables.ods_manga if row["status"] == "cancelled"
    }
    lines, rows = (
        group_by(table, "load_date") for table in (tables.raw_lines, tables.ods_manga)
    )
    for date in {*lines, *rows}:
        lines_removed = sum(
            row["manga_id"] in purge_ids for row in parse_records(lines[date])
        )
        rows_removed = sum(row["manga_id"] in purge_ids for row in rows[date])
        yield {
            "load_date": date,
            "lines_removed": lines_removed,
            "lines_left": len(lines[date]) - lines_removed,
            "rows_removed": rows_removed,
        } | dict.fromkeys(["rows_left", "mart_total"], len(rows[date]) - rows_removed)
