"""Listing, reading and compacting the landing bucket."""

import pytest
from pyspark.errors import PythonException

from shelfline.plans.maintenance import compact, read_ordered_lines
from shelfline.sources.objects import read_object_lines, write_objects
from shelfline.sources.raw_zone import RawZone
from tests.helpers import D1, D2, files_under, final_plan, write_raw_file


def test_missing_bucket_is_empty_and_not_ready(zone):
    assert zone.list_objects().isEmpty()
    assert zone.read_numbered_lines(D1).isEmpty()
    assert zone.readiness(D1).collect() == [(D1, 0, False, 0, 0)]


def test_partition_is_not_ready_when_listing_fails(zone, bucket):
    partition_path = write_raw_file(bucket, D1, "_SUCCESS").parent
    symlink_loop = partition_path.with_name(f"load_date={D2}")
    symlink_loop.symlink_to(symlink_loop)
    assert sorted(zone.readiness([D1, D2]).collect()) == [
        (D1, 1, True, 0, 0),
        (D2, 0, False, 0, 0),
    ]


def test_listing_excludes_filesystem_checksum_files(spark, zone, bucket):
    spark.range(1, numPartitions=1).selectExpr("'x'").write.text(
        f"{zone.location}/spark"
    )
    write_raw_file(bucket, D1, "a.jsonl", "x")
    write_raw_file(bucket, D1, ".a.jsonl.crc", "a checksum that the source sent")
    names = sorted(
        row.object_key.rpartition("/")[2] for row in zone.list_objects().collect()
    )
    assert names[:-1] == [".a.jsonl.crc", "_SUCCESS", "a.jsonl"]
    assert names[-1].startswith("part-")


def test_line_numbers_are_preserved_across_file_splits(zone, bucket, settings):
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    lines = ["" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 150)]
    write_raw_file(bucket, D1, "a.jsonl", *lines)
    write_raw_file(bucket, D2, "a.jsonl", "another date")
    actual = zone.read_numbered_lines(D1).select("line_no", "line").collect()
    assert sorted(actual) == [
        (line_no, line) for line_no, line in enumerate(lines, 1) if line
    ]


def test_reads_all_listed_data_files(zone, bucket):
    names = [
        "a",
        "_b",
        ".c",
        "d:e",
        "f._COPYING_/g",
        "_h=1/i",
        "j/.k/l",
        "m[1]*",
        "n._COPYING_",
    ]
    for name in names:
        write_raw_file(bucket, D1, f"{name}.jsonl", "", name)
    assert zone.list_objects().filter("is_data").count() == len(names)
    actual = zone.read_numbered_lines(D1).select("line", "line_no").collect()
    assert sorted(actual) == [(name, 2) for name in sorted(names)]


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 1000])
def test_each_line_is_read_once_for_any_split_size(zone, bucket, split_bytes):
    content = b"one\r\ntwo\r\rthree\n\n\r\n" + b"long" * 9 + b"\nlast\r"
    write_raw_file(bucket, D1, "a.jsonl").write_bytes("\ufeff".encode() + content)
    lines = read_object_lines(zone.list_objects(), zone.root, split_bytes).collect()
    assert [row.line.encode() for row in sorted(lines)] == content.splitlines()


def test_compaction_keeps_last_duplicate_and_is_idempotent(
    spark, zone, bucket, tmp_path
):
    write_raw_file(bucket, D1, "a.jsonl", "x", "y", " ", "z")
    write_raw_file(bucket, D1, "b.jsonl", "x", "X")
    files_before = files_under(bucket)
    first_target, second_target = (
        RawZone(spark, str(tmp_path / name)) for name in ("once", "twice")
    )
    compact(zone.read_lines(D1), first_target)
    compact(first_target.read_lines(D1), second_target)
    assert [
        row.line for row in sorted(read_ordered_lines(second_target).collect())
    ] == ["y", "z", "x", "X"]
    with pytest.raises(ValueError, match="already holds data"):
        compact(zone.read_lines(D1), zone)
    assert files_under(bucket) == files_before


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_read_ordered_lines_uses_single_scan(
    zone, bucket, settings, capsys, broadcast_limit
):
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    lines = [f"line {i}" for i in range(60)]
    write_raw_file(bucket, D1, "a.jsonl", *lines[:20], "", " ", *lines[20:40])
    write_raw_file(bucket, D1, "b.jsonl", *lines[40:])
    ordered_df = read_ordered_lines(zone)
    assert sorted(ordered_df.collect()) == [
        (D1, pos, line) for pos, line in enumerate(lines, start=1)
    ]
    assert final_plan(ordered_df, capsys).count("FileScan text") == 1


def test_compaction_numbers_edge_case_lines_in_read_order(spark, zone):
    # Synthetic lines: null, blank, duplicate, byte-order mark, embedded newlines, invalid UTF-8.
    lines = [None, b" \t", b"x", "\ufeffa".encode(), b"b\r\n\nc", b"\xff", b"x"]
    rows = [("a.jsonl", line_no, D1, line) for line_no, line in enumerate(lines)] * 2
    rows += [("b.jsonl", 1, D2, b"")]
    raw_df = spark.createDataFrame(
        rows, "object_key string, line_no int, load_date date, line binary"
    )
    assert read_ordered_lines(zone).isEmpty()
    compact(raw_df.withColumn("line", raw_df.line.cast("string")), zone)
    expected = enumerate(["\ufeffa", "b", "c", None, "x"], start=1)
    assert sorted(read_ordered_lines(zone).collect()) == [
        (D1, pos, line) for pos, line in expected
    ]


def test_write_objects_rejects_path_traversal(spark, bucket, tmp_path):
    objects_df = spark.createDataFrame(
        [("../outside", b"x")], "object_key string, content binary"
    )
    with pytest.raises(PythonException, match="below the root"):
        write_objects(objects_df, str(bucket))
    assert not files_under(tmp_path)
