"""Tests for WARC archives and fixity audits. All pages and corruption are synthetic."""

import datetime as dt
import gzip
import re
from collections import Counter

import pyarrow as pa
import pytest

from shelfline.llm.fixity import diff_merkle_trees, build_merkle_tree
from shelfline.llm.warc import scan_archive, write_archives
from tests.llm import samples

RANGE_SIZES = (1_000, 4_000, 16_000)


def make_gzip_member(record_id, body, version="1.0"):
    header = f"WARC/{version}\r\nWARC-Record-ID: {record_id}\r\nContent-Length: {len(body.encode())}"
    return gzip.compress(
        f"{header}\r\n\r\n{body}\r\n\r\n".encode(), compresslevel=0, mtime=0
    )


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def build_merkle_trees(spark, root_dir, files, **options):
    for name, members in files.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / f"{name}.warc.gz").write_bytes(b"".join(members))
    return build_merkle_tree(spark, str(root_dir), RANGE_SIZES, **options)


def test_edge_case_pages_round_trip_through_archives(spark, tmp_path):
    rows = [(f"http://example.org/{n}", text) for n, text in samples.edge_case_texts()]
    rows += [(None, "a\r\n\r\nWARC/1.1\r\n"), ("http://example.org/a b\r\nX: é", "<p>")]
    pages_df = samples.with_conflicting_columns(
        spark.createDataFrame(rows, "url string, html string")
    )
    write_archives(pages_df, str(tmp_path), dt.datetime(2024, 3, 1), file_bytes=600)
    actual, record_ids = [], set()
    for path in tmp_path.glob("*.warc.gz"):
        archive_bytes = path.read_bytes()
        for extent in scan_archive(pa.BufferReader(archive_bytes)):
            record = gzip.decompress(
                archive_bytes[extent.offset : extent.offset + extent.length]
            )
            header, _, block = record.partition(b"\r\n\r\n")
            assert (
                int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
            )
            actual.append((extent.target_uri, block[:-4].decode()))
            record_ids.add(extent.record_id)
    rows[-1] = ("http://example.org/a%20b%0D%0AX:%20%C3%A9", "<p>")
    assert Counter(actual) == Counter(
        (url or "about:blank", html or "") for url, html in rows
    )
    assert len(record_ids) == len(rows) and len(list(tmp_path.glob("*.warc.gz"))) > 4


def test_diff_locates_each_corruption_type(spark, tmp_path):
    records = [
        make_gzip_member(f"r{n}", samples.random_text(n, 30 + n)) for n in range(100)
    ]
    offsets = [sum(map(len, records[:n])) for n in range(101)]
    altered_record = make_gzip_member(
        "r3", samples.random_text(3, 33).replace("ka", "ko")
    )
    replica = {
        "deep/same": records,
        "flipped": [*records[:60], flip_bit(records[60], 99), *records[61:]],
        "altered": [*records[:3], altered_record, *records[4:]],
        "cut": [*records[:99], records[99][:50]],
        "dropped": [*records[:98], records[99]],
    }
    primary = dict.fromkeys(replica, records) | {"lost": records[:1], "empty": []}
    diff_df = diff_merkle_trees(
        build_merkle_trees(spark, tmp_path / "one", primary),
        build_merkle_trees(spark, tmp_path / "two", replica),
    )

    def expected_row(name, side, index, finding, new_index=None, length=None):
        record_id = None if finding == "corrupt" else f"r{index}"
        extent = offsets[new_index or index], length or len(records[index])
        return f"{name}.warc.gz", side, *extent, finding, record_id, None

    assert sorted(map(tuple, diff_df.collect())) == [
        expected_row("altered", "primary", 3, "altered"),
        expected_row("altered", "replica", 3, "altered"),
        expected_row("cut", "primary", 99, "unmatched"),
        expected_row("cut", "replica", 99, "corrupt", length=50),
        expected_row("dropped", "primary", 98, "unmatched"),
        expected_row("dropped", "primary", 99, "moved"),
        expected_row("dropped", "replica", 99, "moved", new_index=98),
        expected_row("flipped", "primary", 60, "unmatched"),
        expected_row("flipped", "replica", 60, "corrupt"),
        expected_row("lost", "primary", 0, "unmatched"),
    ]


def test_diff_skips_subtrees_with_matching_hashes(spark, tmp_path):
    tree_df = build_merkle_trees(
        spark,
        tmp_path,
        {"file": [make_gzip_member(f"r{n}", "same " * 50) for n in range(50)]},
    )
    assert diff_merkle_trees(tree_df, tree_df.filter("level > 0")).isEmpty()


def test_root_hash_depends_on_file_names_and_content_not_base_directory(
    spark, tmp_path
):
    first = [make_gzip_member("r1", "one")]
    second = [make_gzip_member("r2", "other")]
    replicas = [
        {"a": first, "b": second},
        {"b": second, "a": first},
        {"a": second, "b": first},
    ]
    [original], [copy], [swapped] = (
        build_merkle_trees(spark, tmp_path / str(n), files)
        .filter(f"level = {len(RANGE_SIZES) + 3}")
        .collect()
        for n, files in enumerate(replicas)
    )
    assert original.digest == copy.digest != swapped.digest


def test_splitting_file_across_tasks_yields_same_tree(spark, tmp_path):
    records = [
        make_gzip_member(f"r{n}", samples.random_text(n, 30 + 900 * (n == 20)))
        for n in range(60)
    ]
    files = {
        "large": [b"junk", *records[:40], bytes(9_000), *records[40:]],
        "small": records[:1],
    }
    unsplit_nodes, split_nodes = (
        build_merkle_trees(spark, tmp_path, files, section_bytes=size).collect()
        for size in (1 << 20, 3_000)
    )
    assert Counter(split_nodes) == Counter(unsplit_nodes)
    assert sum(bool(node.is_record) for node in unsplit_nodes) == 61


def scan_in_sections(content, section_size):
    reader = pa.BufferReader(content)
    starts = range(0, len(content), section_size)
    return [
        extent
        for start in starts
        for extent in scan_archive(reader, start, start + section_size)
    ]


def test_sectioned_scan_matches_full_scan_for_any_section_size():
    first, second, third = (
        make_gzip_member(f"r{n}", samples.random_text(n, 10)) for n in range(3)
    )
    corrupted = b"junk" + first + flip_bit(second, 40) + third + first + second[:30]
    for content in (first + second + third, corrupted, bytes(50)):
        expected = list(scan_archive(pa.BufferReader(content)))
        for section_size in range(1, len(content) + 2):
            assert scan_in_sections(content, section_size) == expected


def test_sectioned_scan_finds_all_records_despite_nested_archive():
    inner = make_gzip_member("inner", "stored as it is") * 2
    header = f"WARC/1.0\r\nContent-Length: {len(inner)}\r\n\r\n".encode()
    outer = gzip.compress(header + inner + b"\r\n\r\n", compresslevel=0)
    content = make_gzip_member("r1", "before") + outer + make_gzip_member("r2", "after")
    expected = set(scan_archive(pa.BufferReader(content)))
    for section_size in range(1, len(content)):
        actual = scan_in_sections(content, section_size)
        assert expected <= set(actual) and len(
            {extent.offset for extent in actual}
        ) == len(actual)


def test_empty_input_yields_empty_tree_and_diff(spark, tmp_path):
    pages_df = spark.createDataFrame([], "url string, html string")
    write_archives(pages_df, str(tmp_path), dt.datetime(2024, 3, 1))
    tree_df = build_merkle_tree(spark, str(tmp_path))
    assert tree_df.isEmpty() and diff_merkle_trees(tree_df, tree_df).isEmpty()


@pytest.mark.parametrize(
    "compress", [bytes, lambda member: gzip.compress(gzip.decompress(member))]
)
def test_bit_flip_changes_only_the_containing_extent(compress):
    content = b"".join(
        compress(make_gzip_member(f"r{n}", samples.random_text(n, 20)))
        for n in range(3)
    )
    original_extents = set(scan_archive(pa.BufferReader(content)))
    for offset in range(len(content)):
        extents = set(scan_archive(pa.BufferReader(flip_bit(content, offset))))
        (changed,) = extents - original_extents
        assert (
            len(extents) == 3
            and changed.offset <= offset < changed.offset + changed.length
        )
