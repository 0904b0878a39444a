"""Helpers for building small test inputs and comparing results."""

import datetime as dt
import json
import uuid
from collections import Counter
from pathlib import Path

from shelfline import schemas

D1, D2, D3 = (dt.date(2024, 3, day) for day in (1, 2, 3))


def collect_rows(df):
    return df.toArrow().to_pylist()


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to ten significant digits."""

    def round_float(value):
        return float(f"{value:.10g}") if isinstance(value, float) else value

    return Counter(
        tuple((name, round_float(row[name])) for name in sorted(row)) for row in rows
    )


def assert_same_rows(actual, expected):
    actual_rows = to_multiset(
        actual if isinstance(actual, list) else collect_rows(actual)
    )
    expected_rows = to_multiset(expected)
    assert (
        not actual_rows - expected_rows and not expected_rows - actual_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}\nmissing: {list(expected_rows - actual_rows)[:3]}"


def raw_lines(spark, lines_by_date, object_key="a.jsonl"):
    """Build a raw lines DataFrame. Strings are used as is; other values are serialised to JSON."""
    rows = [
        (
            f"{date}/{object_key}",
            line_no,
            date,
            dt.datetime.combine(date, dt.time(23)),
            text(line),
        )
        for date, lines in lines_by_date.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return spark.createDataFrame(rows, schemas.RAW_LINES)


def snapshot_rows(spark, rows):
    """Build a snapshot DataFrame from (manga_id, load_date, status) tuples."""
    padded_rows = [
        (key, None, status, None, None, None, None, date) for key, date, status in rows
    ]
    return spark.createDataFrame(padded_rows, schemas.SNAPSHOT)


def collect_statuses(snapshot_df):
    """Collect a snapshot as sorted (manga_id, load_date, status) rows."""
    rows = snapshot_df.select("manga_id", "load_date", "status").collect()
    return sorted(rows, key=lambda row: (row.manga_id, row.load_date, row.status or ""))


def text(line):
    return line if isinstance(line, str) else json.dumps(line, ensure_ascii=False)


def write_raw_file(root, load_date, filename, *lines):
    """Write a JSON Lines file to the raw zone under ``root``."""
    path = root / "raw" / "manga" / f"load_date={load_date}" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(map(text, lines)), encoding="utf-8")
    return path


def files_under(folder):
    """Read all files under ``folder`` recursively into a mapping of path to bytes."""
    paths = Path(str(folder).removeprefix("file:")).rglob("*")
    return {path: path.read_bytes() for path in paths if path.is_file()}


def final_plan(df, capsys):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def count_rows_read(spark, action):
    """Run ``action`` and return the number of rows its tasks read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )
