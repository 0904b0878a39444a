"""Reference parsing and normalisation of raw lines, using Python's JSON parser."""

import datetime as dt
import json
import re
from functools import cache

from tests.brute_force.tables import pick

ID_NAMES = ("id", "mangaId", "manga_id", "uuid")
VALUES = ("title", "status", "last_chapter", "year", "tags", "updated_at")
INVALID = object()


def parse(text, **hooks):
    try:
        return json.loads(text, parse_constant=int, **hooks)
    except (TypeError, ValueError):
        return INVALID


def json_type(value):
    names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return names.get(type(value), "number")


def inside(value, *path):
    """Return the nested object at ``path``, or an empty dict if it is missing or not an object."""
    if not isinstance(value, dict):
        return {}
    return inside(value.get(path[0]), *path[1:]) if path else value


def field_candidates(record, name):
    return [record.get(name), inside(record, "attributes").get(name)]


def strings(candidates):
    return [value for value in candidates if type(value) is str]


def scalars(candidates):
    return [
        str(value)
        for value in candidates
        if type(value) is str or (type(value) is int and -(2**63) <= value < 2**63)
    ]


def first(candidates):
    return candidates[0] if candidates else None


def ids(record):
    return scalars(map(inside(record).get, ID_NAMES))


def canonical(value):
    """Serialise to JSON with sorted keys. Expects numbers as the bytes of their original text."""
    if isinstance(value, dict):
        members = (
            f"{json.dumps(name)}: {canonical(value[name])}" for name in sorted(value)
        )
        return "{" + ", ".join(members) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(canonical, value)) + "]"
    return value.decode() if isinstance(value, bytes) else json.dumps(value)


def canonical_text(text):
    return canonical(parse(text, parse_float=str.encode, parse_int=str.encode))


def _in_languages(translations, languages):
    return list(filter(None, strings(map(translations.get, languages.split()))))


def _title(record):
    candidates = strings([record.get("title")])
    for translations in map(inside, field_candidates(record, "title")):
        candidates += _in_languages(translations, "en ru ja") + strings(
            translations.values()
        )
    return first(candidates)


def _tag_names(record):
    tags = first(list(filter(None, field_candidates(record, "tags"))))
    name_candidates = [
        strings([inside(tag).get("name")])
        + _in_languages(inside(tag, "attributes", "name"), "en ru")
        + list(inside(tag, "attributes", "name").values())
        for tag in (tags if json_type(tags) == "array" else [])
    ]
    return list(filter(None, strings(map(first, name_candidates))))


def _year(text):
    if text is not None and re.fullmatch(r"\s*[-+]?\d+\s*", text, re.ASCII):
        return int(text) if abs(int(text)) < 10_000 else None
    return None


def _timestamp(text):
    pattern = (
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[-+]\d\d:[0-5]\d)?)?"
    )
    if text is None or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        timestamp = dt.datetime.fromisoformat(text)
        offset = timestamp.utcoffset() or dt.timedelta()
        utc = timestamp.replace(tzinfo=None) - offset
    except (OverflowError, ValueError):
        return None
    return utc if abs(offset) <= dt.timedelta(hours=18) else None


@cache
def describe(line):
    """Classify a raw line and, if it is a valid record, extract its fields."""
    record = parse(line)
    if record is INVALID:
        return {
            "verdict": (
                "blank" if line is not None and not line.strip(" \t") else "malformed"
            )
        }
    if json_type(record) != "object":
        return {"verdict": "not_object"}
    tag_names = _tag_names(record)
    flattened = inside(record, "attributes") | record
    year_text = first(scalars(map(flattened.get, ("year", "publishYear"))))
    updated_text = first(strings(field_candidates(record, "updatedAt")))
    chapters = field_candidates(record, "lastChapter") + field_candidates(
        record, "last_chapter"
    )
    return {
        "verdict": "record",
        "record": record,
        "manga_id": first([*ids(record), canonical_text(line)[:64]]),
        "id_source": first([name for name in ID_NAMES if scalars([record.get(name)])])
        or "content",
        "title": _title(record),
        "status": first(strings(field_candidates(record, "status"))),
        "last_chapter": first(scalars(chapters)),
        "year_text": year_text,
        "year": _year(year_text),
        "tag_names": tag_names,
        "tags": ", ".join(tag_names) or None,
        "n_tags": len(tag_names),
        "updated_text": updated_text,
        "updated_at": _timestamp(updated_text),
    }


def describe_lines(lines):
    return [row | describe(row["line"]) for row in lines]


def parse_records(lines):
    return [row for row in describe_lines(lines) if row["verdict"] == "record"]


def parse_records_with_id(lines):
    return [row for row in parse_records(lines) if row["id_source"] != "content"]


def normalize_records(lines):
    columns = ("object_key", "line_no", "manga_id", *VALUES, "load_date")
    return [pick(row, *columns) for row in parse_records(lines)]
