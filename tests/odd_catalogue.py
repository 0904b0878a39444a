"""Generate a small test dataset in which nearly every row is an edge case.

All content, including the deliberately corrupted JSON and bytes, is synthetic.
"""

import datetime as dt
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

# The dates span the start of daylight saving time in the test session's time zone.
DATES = [dt.date(2024, 3, day) for day in (1, 8, 9, 10, 12, 16)]
IDS = [
    "7",
    "7",
    "7",
    "07",
    "",
    " 7",
    "a",
    "A",
    "é",
    "😀",
    "～",
    *map(str, range(20, 34)),
]
STATUSES = [
    None,
    "",
    " ",
    "ongoing",
    "Ongoing ",
    "completed",
    "HIATUS",
    "cancelled",
    "ΟΔΟΣ",
    "\tx",
]
TITLES = [
    None,
    "",
    " ",
    "Paper Moon Diary",
    "paper  moon\u00a0diary ",
    "Paper Mon Diary",
    "Paper Moon Diary😀",
    "Cafe\u0301 of the Lost",
    "Caf\u00e9 of the Lost",
    'a "quoted", back\\slashed\\',
    "two\nlines\r\nand\rmore\u2028\u0085",
    '{"en": "looks like JSON"}',
    '""',
    "\\N",
    "#\ufeffnull\x00",
]
TAG_VALUES = [
    "Drama",
    "drama",
    "Space",
    "Swords, Sails",
    " Pets",
    "😀",
    "～",
    "Noir",
    "War",
    "",
]
CHAPTER_VALUES = [
    None,
    "",
    "007",
    "7",
    "10.5",
    "10.5000",
    "Ch. 3",
    " 4",
    "12\n",
    "999999999.999",
]
TIMESTAMP_VALUES = [
    "2024-03-10T02:30:00",
    "2024-03-10 11:30+09:00",
    "2024-03-10T02:30:00.123456789Z",
    "2023-01-02",
    "2024-02-30T00:00:00Z",
    "2024-03-01T24:00:00",
    "2024-03-01T10:00:60",
    "2024-03-01T10:00-18:00",
    "2024-03-01T10:00+18:01",
    "2024-03-01Z",
    " 2024-03-01",
    "0001-01-01T00:00+01:00",
    "1500-02-28T10:00",
    "10:00:00",
]
YEAR_VALUES = [
    0,
    1999,
    2001,
    -5,
    9999,
    10000,
    " 1999\t",
    "+2001",
    "0001999",
    "1999.0",
    "n/a",
    "١٩٩٩",
]
WRONG_TYPES = [
    None,
    True,
    False,
    0,
    0.0,
    12.0,
    10.5,
    2**63,
    -(2**63),
    "",
    "x",
    [],
    [1],
    {},
]
MALFORMED_LINES = [
    "",
    " \t",
    "\u00a0",
    "null",
    "12",
    '"text"',
    '[{"id": 1}]',
    '{"id": 1',
    '{"id": 1} x',
    '{"id": 1}]',
    '{"id": 1},{"id": 2}',
    '{"id": 1,}',
    "{'id': 1}",
    '{"id": 1, "score": NaN}',
    '{"id": 01}',
    '\ufeff{"id": 1}',
]
EDGE_CASE_RECORDS = [
    "{}",
    ' \t{"id": -0, "status": "draft", "status": "ongoing"} ',
    '{"id": 20, "title": {"ko": 1, "fr": "F", "ko": "K"}, "attributes": 5, "attributes": {}}',
    '{"\\u0069d": 21, "title": {"zz": "first"}, "title": {"yy": "Y", "aa": "A"}}',
    '{"b":[1.50,1E3,-0,{"z":"a|b, c: \\"d\\"","a":"\\u001F\\/"}],"a":"é😀\\\\u00E9"}',
    '{"😀": 1, "～": 2, "a.b": {"": null}, "year": 1e3}',
]


def write(folder, seed=5):
    """Write the test tables as Parquet files to ``folder`` and return its path."""
    rng = random.Random(seed)
    runs = [_generate_run(rng, run_id) for run_id in (-11, -2, *range(1, 19))]
    tables = {
        "extract_runs": runs,
        "api_responses": [row for run in runs for row in _generate_requests(rng, run)],
        "raw_files": _generate_files(rng),
        "raw_lines": _generate_archive(rng),
        "ods_manga": _generate_snapshot(rng),
        "stale_daily_counts": [
            {"load_date": dt.date(2024, 3, day), "status": status, "count_manga": 3}
            for day in (1, 2, 20, 20)
            for status in (None, "gone")
        ],
    }
    int32_columns = ("page_size", "attempt", "elapsed_ms", "http_status", "year")
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rng.sample(rows, len(rows)))
        fields = [
            field.with_type(pa.int32()) if field.name in int32_columns else field
            for field in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), folder / f"{name}.parquet")
    return folder


def record(rng):
    """Generate a record with a random schema, where any field may be missing or of the wrong type."""

    def generate_object(generators):
        names = rng.sample(sorted(generators), rng.randint(0, len(generators)))
        return {
            name: generators[name]() if rng.random() < 0.8 else rng.choice(WRONG_TYPES)
            for name in names
        }

    def generate_translations(texts):
        return generate_object(
            dict.fromkeys(("en", "ru", "ja", "ko", "EN"), lambda: rng.choice(texts))
        )

    def generate_tag():
        nested = {"name": lambda: generate_translations(TAG_VALUES)}
        return generate_object(
            {
                "name": lambda: rng.choice(TAG_VALUES),
                "attributes": lambda: generate_object(nested),
            }
        )

    field_generators = {
        "title": lambda: rng.choice(
            [rng.choice(TITLES), generate_translations(TITLES)]
        ),
        "status": lambda: rng.choice(STATUSES),
        "tags": lambda: [
            rng.choice([generate_tag(), generate_tag(), '{"name": "bare"}'])
            for _ in range(4)
        ],
        "updatedAt": lambda: rng.choice(TIMESTAMP_VALUES),
        **dict.fromkeys(
            ("lastChapter", "last_chapter"), lambda: rng.choice([*CHAPTER_VALUES, 12])
        ),
        **dict.fromkeys(("year", "publishYear"), lambda: rng.choice(YEAR_VALUES)),
    }
    id_fields = rng.sample(
        ["id", "mangaId", "manga_id", "uuid", "ID"], rng.choice([1] * 30 + [2])
    )
    ids = {name: rng.choice([*IDS, 7, 7, True, 1.5]) for name in id_fields}
    return (
        generate_object(
            field_generators | {"attributes": lambda: generate_object(field_generators)}
        )
        | ids
    )


def _generate_lines(rng, count):
    def generate_line():
        if rng.random() < 0.15:
            return rng.choice(MALFORMED_LINES + EDGE_CASE_RECORDS)
        return json.dumps(record(rng), ensure_ascii=rng.random() < 0.3)

    return [generate_line() for _ in range(count)]


def _make_timestamp(date, **offset):
    return dt.datetime.combine(date, dt.time()) + dt.timedelta(**offset)


def _generate_archive(rng):
    objects = [
        (date, hours, _generate_lines(rng, 25))
        for date in DATES
        for hours in (26.5, 26.5, 47.99)
    ]
    objects += [
        (DATES[1], 48, _generate_lines(rng, 25) + EDGE_CASE_RECORDS),
        (dt.date(2024, 3, 13), 100, MALFORMED_LINES[::-1]),
        (dt.date(2024, 3, 14), 100, EDGE_CASE_RECORDS),
    ]
    return [
        {
            "object_key": f"raw/manga/load_date={date}/{'😀～a'[index % 3]}{index}.jsonl",
            "line_no": line_no,
            "load_date": date,
            "landed_at": _make_timestamp(date, hours=hours),
            "line": line,
        }
        for index, (date, hours, lines) in enumerate(objects)
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_files(rng):
    def generate_content(line_sep="\n"):
        return line_sep.join(_generate_lines(rng, 15)).encode()

    partition_files = {
        "2024-03-08/a.jsonl": b"\xef\xbb\xbf" + generate_content("\r\n") + b"\n\n",
        "2024-03-08/a b+%41[1]{x}*é.jsonl": generate_content("\r"),
        "2024-03-08/deep/er/load_date=2024-03-09/b.jsonl": generate_content()
        + b'\n{"id": "\xff"}',
        "2024-03-08/_SUCCESS": b"",
        "2024-03-08/empty.jsonl": b"",
        "2024-03-09/_hidden.jsonl": b"\xef\xbb\xbf"
        + generate_content("\r\n")
        + b"\r\xc3(\n",
        "2024-03-09/.dot/c.jsonl": generate_content(),
        "2024-03-09/_run=1/c.jsonl": generate_content(),
        "2024-03-09/10:30.jsonl": generate_content(),
        "2024-03-09/z.jsonl": generate_content(),
        "2024-03-10/a.JSONL": generate_content(),
        "2024-03-10/a.jsonl.tmp": generate_content(),
        "2024-03-10/.orphan.crc": b"1",
        "2024-03-12/bad.jsonl": "\n".join(MALFORMED_LINES).encode(),
        "2024-03-13/.jsonl": generate_content(),
        "2024-02-30/a.jsonl": generate_content(),
        "2024-3-4/a.jsonl": generate_content(),
    }
    objects = {
        f"raw/manga/load_date={key}": data for key, data in partition_files.items()
    }
    objects |= dict.fromkeys(
        ("raw/manga/top.jsonl", "raw/mangas/a.jsonl", "a.csv"), generate_content()
    )
    return [
        {
            "object_key": key,
            "modified_at": _make_timestamp(DATES[2], hours=index),
            "content": data,
        }
        for index, (key, data) in enumerate(
            rng.sample(sorted(objects.items()), len(objects))
        )
    ]


def _generate_snapshot(rng):
    return [
        row
        for _ in range(160)
        for row in [_generate_snapshot_row(rng)] * rng.randint(1, 2)
    ]


def _generate_snapshot_row(rng):
    age = dt.timedelta(
        days=rng.choice([-2, 0, 179, 180, 400]), microseconds=rng.randint(0, 1)
    )
    date = rng.choice(DATES)
    return {
        "manga_id": rng.choice(IDS),
        "title": rng.choice(TITLES),
        "status": rng.choice(STATUSES),
        "last_chapter": rng.choice(CHAPTER_VALUES),
        "year": rng.choice([None, 0, -5, 7, 1999, 2000, 2001, 9999]),
        "tags": rng.choice(
            [None, *[", ".join(rng.choices(TAG_VALUES, k=rng.randint(0, 6)))] * 5]
        ),
        "updated_at": rng.choice([None, _make_timestamp(date, hours=2.5) - age]),
        "load_date": date,
    }


def _generate_run(rng, run_id):
    urls = [None, "", *["https://catalogue.example/manga"] * 8]
    return {
        "run_id": run_id,
        "load_date": rng.choice(DATES[:3]),
        "started_at": _make_timestamp(
            DATES[3], hours=2.5, milliseconds=rng.randint(0, 1999)
        ),
        "page_size": rng.randint(1, 3),
        "primary_url": rng.choice(urls) if run_id != 1 else None,
        "fallback_url": rng.choice(urls) if run_id != 1 else "",
    }


def _generate_response_body(rng, page_size):
    count = rng.choice([page_size] * 5 + [page_size + 1, page_size - 1])
    items = [
        rng.choice([record(rng)] * 40 + WRONG_TYPES + TITLES) for _ in range(count)
    ]
    valid_bodies = [
        json.dumps({"data": items}, indent=1),
        json.dumps(items, ensure_ascii=False),
    ]
    edge_case_bodies = [
        None,
        "<html>",
        "null",
        '"[1]"',
        '{"data": null}',
        '{"data": "[1]"}',
        '{"data": {"z": 1.0, "id": "a"}}',
        '{"data": [1], "data": 2}',
        '{"Data": [1, 2], "id": 5}',
        valid_bodies[0][:-1],
        valid_bodies[1] + "]",
    ]
    return rng.choice(valid_bodies * 15 + edge_case_bodies)


def _generate_requests(rng, run):
    offsets = [-run["page_size"], *range(5 * run["page_size"] + 1)]
    for offset in offsets:
        for endpoint in ("primary", "fallback"):
            for attempt in rng.choice(
                [[1], [1, 2, 3], [1, 2, 3], [2], [1, 3, 4], [0, 4]]
            ):
                status = rng.choice([200] * 12 + [304, None, 400, 404, 429, 501, 503])
                delay = (
                    rng.choice([0, 0.0015, 600, 600.001, -1])
                    if endpoint == "fallback"
                    else 0
                )
                body = (
                    "[]"
                    if offset == offsets[-1]
                    else _generate_response_body(rng, run["page_size"])
                )
                request = {
                    "run_id": run["run_id"] if run["run_id"] != 2 else 99,
                    "endpoint": endpoint,
                    "page_offset": offset,
                    "attempt": attempt,
                    "requested_at": _make_timestamp(
                        DATES[3], minutes=15 * offset, seconds=delay
                    ),
                    "elapsed_ms": (
                        rng.choice([None, 0, 5, 5, 80]) if offset >= 0 else None
                    ),
                    "http_status": status,
                    "body": status and body,
                }
                yield from [request] * rng.choice([1, 1, 1, 2])
