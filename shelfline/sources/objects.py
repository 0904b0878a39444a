"""List, read and write files by exact name from within Spark tasks.

Spark's built-in file sources generate their own output names, and skip empty files and names that
start with an underscore or a dot. A landing bucket needs exact names and access to all files.
"""

import codecs
import contextlib
import itertools
import math
import operator
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.operators.skew import ensure_parallelism
from shelfline.paths import STAGING_FOLDER, open_location

Batches = Iterator[pa.RecordBatch]

# Marker file indicating that a folder may be only partially written.
INCOMPLETE_MARKER = "_INCOMPLETE"

_LISTING = "object_key string, size_bytes bigint, modified_at timestamp_ntz"
_LINES = "object_key string, split_start bigint, position bigint, line binary"
_BATCH_ROWS = 10_000
_SPLIT_BYTES = 1 << 25
_PROBE_BYTES = 1 << 16


def list_objects(folders: DataFrame, root: str, skip_errors: bool = False) -> DataFrame:
    """Recursively list files with their ``object_key``, ``size_bytes`` and ``modified_at``.

    ``folders`` holds paths relative to ``root`` in ``object_key``. One task lists a folder's direct
    children, which are then traversed in parallel. File contents are not read. With
    ``skip_errors``, a folder that cannot be listed is treated as empty.
    """
    schema = to_arrow_schema(StructType.fromDDL(_LISTING))
    filesystem, base = open_location(root)

    def expand_entries(entries: list[dict], list_fn: Callable) -> Iterator[dict]:
        for entry in entries:
            if entry.get("size_bytes") is not None:
                yield entry
                continue
            with (
                contextlib.suppress(OSError)
                if skip_errors
                else contextlib.nullcontext()
            ):
                yield from list_fn(filesystem, base, entry["object_key"])

    def list_level(entries: DataFrame, list_fn: Callable) -> DataFrame:
        def list_partition(batches: Batches) -> Batches:
            for batch in batches:
                yield from _batches(expand_entries(batch.to_pylist(), list_fn), schema)

        return entries.mapInArrow(list_partition, _LISTING)

    parallelism = folders.sparkSession.sparkContext.defaultParallelism
    children = list_level(folders.select("object_key"), _list_children).repartition(
        parallelism, "object_key"
    )
    return list_level(children, _list_files)


def read_object_lines(
    objects: DataFrame, root: str, split_bytes: int = _SPLIT_BYTES
) -> DataFrame:
    """Read each ``line`` of the listed files, with its ``split_start`` and in-split ``position``.

    Files are divided into splits of ``split_bytes`` that are distributed across tasks. A line
    belongs to the split in which it starts, and ends with LF, CR or CRLF.
    """
    schema = to_arrow_schema(StructType.fromDDL(_LINES))
    filesystem, base = open_location(root)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for key, start in zip(*batch.to_pydict().values(), strict=True):
                with filesystem.open_input_file(f"{base}/{key}") as file:
                    lines = _read_split_lines(file, start, start + split_bytes)
                split_cols = [pa.repeat(value, len(lines)) for value in (key, start)]
                yield pa.record_batch(
                    [*split_cols, np.arange(len(lines)), lines], schema
                )

    split_starts = sequence(lit(0), col("size_bytes"), lit(split_bytes))
    splits = objects.select("object_key", explode(split_starts))
    parallelism = objects.sparkSession.sparkContext.defaultParallelism
    lines = splits.repartition(parallelism).mapInArrow(read_partition, _LINES)
    return lines.withColumn("line", col("line").cast("string"))


def write_objects(df: DataFrame, root: str, order_by: Iterable[str] = ()) -> None:
    """Write one file per ``object_key``, concatenating its ``content`` in ``order_by`` order.

    Each file is written by a single task, so callers should choose keys that bound the file size.
    """
    ordered = df.repartition("object_key").sortWithinPartitions("object_key", *order_by)
    write_ordered_objects(ordered, root)


def write_ordered_objects(df: DataFrame, root: str) -> None:
    """Write files like ``write_objects``, from rows already partitioned by key and sorted.

    Files are staged and moved once complete, so a failed or retried task leaves no partial file.
    """
    filesystem, base = open_location(root)

    def write_partition(batches: Batches) -> None:
        filesystem.create_dir(f"{base}/{STAGING_FOLDER}")
        chunks = itertools.chain.from_iterable(map(_content_by_key, batches))
        for key, parts in itertools.groupby(chunks, operator.itemgetter(0)):
            target = _object_path(base, key)
            staging_path = f"{base}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                staging_path, compression=None
            ) as stream:
                for _, content in parts:
                    stream.write(content.as_buffer())
            filesystem.create_dir(posixpath.dirname(target))
            filesystem.move(staging_path, target)

    _foreach_partition_arrow(
        df.select("object_key", col("content").cast("binary")), write_partition
    )


def publish(keys: DataFrame, staging: str, root: str) -> None:
    """Move the folders named in ``object_key`` from ``staging`` to ``root``.

    Object stores move files one by one, so a folder is marked as incomplete until all its files
    have moved. Existing complete folders are left unchanged, so publishing is idempotent.
    """
    (filesystem, source), (_, target) = open_location(staging), open_location(root)

    def move_folders(batches: Batches) -> None:
        for batch in batches:
            for key in batch["object_key"].to_pylist():
                _move_folder(
                    filesystem, _object_path(source, key), _object_path(target, key)
                )

    _foreach_partition_arrow(
        ensure_parallelism(keys.select("object_key")), move_folders
    )


def _foreach_partition_arrow(
    rows: DataFrame, action: Callable[[Batches], None]
) -> None:
    """Emulate ``foreachPartition`` on Arrow batches to avoid converting large files to ``Row``."""

    def run_action(batches: Batches) -> Batches:
        action(batches)
        return iter(())

    rows.mapInArrow(run_action, "unused boolean").write.format("noop").mode(
        "append"
    ).save()


def _content_by_key(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.BinaryScalar]]:
    """Group consecutive rows by ``object_key`` and concatenate each group's ``content``."""
    key_runs = pc.run_end_encode(batch["object_key"])
    content = batch["content"]
    grouped = pa.ListArray.from_arrays([0, *key_runs.run_ends.to_pylist()], content)
    concatenated = pc.binary_join(grouped, pa.scalar(b"", content.type))
    return zip(key_runs.values.to_pylist(), concatenated, strict=True)


def _move_folder(filesystem: fs.FileSystem, source: str, target: str) -> None:
    existing_names = [entry.base_name for entry in _entries(filesystem, target)]
    if existing_names and INCOMPLETE_MARKER not in existing_names:
        return
    marker = f"{target}/{INCOMPLETE_MARKER}"
    filesystem.create_dir(target)
    filesystem.open_output_stream(marker).close()
    for entry in _entries(filesystem, source):
        filesystem.move(entry.path, f"{target}/{entry.base_name}")
    filesystem.delete_file(marker)


def _read_split_lines(file: pa.NativeFile, start: int, end: int) -> pa.Array:
    read_start, read_end = (_next_line_start(file, offset) for offset in (start, end))
    block = file.read_at(read_end - read_start, read_start).removeprefix(
        b"" if start else codecs.BOM_UTF8
    )
    block = block.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
    lines = pc.split_pattern(pa.array([block]), b"\n").flatten()
    return lines if lines[-1].as_py() else lines[:-1]


def _next_line_start(file: pa.NativeFile, at: int) -> int:
    """Return the offset of the first line starting at or after ``at``, or the file size if none."""
    if at == 0:
        return 0
    for offset in range(at - 1, file.size(), _PROBE_BYTES):
        line_end = re.search(rb"\r\n?|\n", file.read_at(_PROBE_BYTES + 1, offset))
        if line_end and line_end.start() < _PROBE_BYTES:
            return offset + line_end.end()
    return file.size()


def _object_path(base: str, key: str) -> str:
    if {"", ".", ".."} & set(key.split("/")):
        raise ValueError(f"{key!r} does not name a path below the root")
    return f"{base}/{key}"


def _entries(
    filesystem: fs.FileSystem, path: str, recursive: bool = False
) -> list[fs.FileInfo]:
    return filesystem.get_file_info(fs.FileSelector(path, True, recursive))


def _list_children(filesystem: fs.FileSystem, base: str, folder: str) -> Iterator[dict]:
    """Yield a folder's direct children. Entries without a size still need to be expanded.

    Local listings stream names only, whereas remote listings also include sizes.
    """
    if filesystem.type_name == "local":
        with contextlib.suppress(FileNotFoundError), os.scandir(
            f"{base}/{folder}"
        ) as entries:
            yield from (
                {"object_key": posixpath.join(folder, entry.name)} for entry in entries
            )
    else:
        yield from (
            _to_listing_row(entry, base)
            for entry in _entries(filesystem, f"{base}/{folder}")
        )


def _list_files(filesystem: fs.FileSystem, base: str, key: str) -> Iterator[dict]:
    info = filesystem.get_file_info(f"{base}/{key}")
    for entry in (
        [info] if info.is_file else _entries(filesystem, info.path, recursive=True)
    ):
        if entry.is_file and not _is_checksum_file(filesystem, entry):
            yield _to_listing_row(entry, base)


def _to_listing_row(entry: fs.FileInfo, base: str) -> dict:
    key = entry.path.removeprefix(f"{base}/")
    return {"object_key": key, "size_bytes": entry.size, "modified_at": entry.mtime}


def _is_checksum_file(filesystem: fs.FileSystem, entry: fs.FileInfo) -> bool:
    """Detect Hadoop's ``.NAME.crc`` sidecar for a local file: a header plus 4 bytes per 512."""
    if not (match := re.fullmatch(r"(.*/)\.([^/]+)\.crc", entry.path)):
        return False
    data_file = filesystem.get_file_info(match[1] + match[2])
    return data_file.is_file and entry.size == 8 + 4 * math.ceil(data_file.size / 512)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Batches:
    while chunk := list(itertools.islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
