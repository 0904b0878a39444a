"""Write and scan web archives (WARC 1.1, ISO 28500), with one gzip member per record."""

import base64
import datetime as dt
import gzip
import hashlib
import itertools
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shelfline.llm.arrays import Batches, iter_slices
from shelfline.sources.objects import write_ordered_objects

SUFFIX = ".warc.gz"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_HEADER_BYTES = 1 << 16
_RECORDS_PER_BATCH = 1_000


class Extent(NamedTuple):
    """A byte range in an archive, holding either one record or unreadable data."""

    offset: int
    length: int
    digest: bytes
    is_record: bool = False
    record_id: str | None = None
    target_uri: str | None = None


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: dt.datetime,
    file_bytes: int = 1_000_000_000,
) -> None:
    """Write each row's ``html`` as a resource record for its ``url``, in a new ``output_dir``.

    Each task writes its own files and rolls over after ``file_bytes``; a file becomes visible only
    once complete. Null HTML is written as empty and a null URL as ``about:blank``. Duplicate rows
    each get a record with a unique id. ``captured_at`` must be in UTC.
    """

    def encode_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        file_index = 0
        file_size = 0
        counter = itertools.count()
        for batch in batches:
            for row_slice in iter_slices(len(batch), _RECORDS_PER_BATCH):
                object_keys, gzip_members = [], []
                for url, html in zip(
                    *batch[row_slice].to_pydict().values(), strict=True
                ):
                    if file_size >= file_bytes:
                        file_index, file_size = file_index + 1, 0
                    record = _build_resource_record(
                        url, html, captured_at, f"{partition_id} {next(counter)}"
                    )
                    object_keys.append(
                        f"pages-{partition_id:05d}-{file_index:05d}{SUFFIX}"
                    )
                    gzip_members.append(gzip.compress(record, compresslevel=3, mtime=0))
                    file_size += len(gzip_members[-1])
                yield pa.record_batch(
                    {"object_key": object_keys, "content": gzip_members}
                )

    filled_pages = pages.select(
        coalesce(col("url").cast("binary"), lit(b"about:blank")).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("html"),
    )
    write_ordered_objects(
        filled_pages.mapInArrow(encode_partition, "object_key string, content binary"),
        output_dir,
    )


def scan_archive(
    file: pa.NativeFile, start: int = 0, end: int | None = None
) -> Iterator[Extent]:
    """Yield contiguous extents covering an archive, each with the SHA-256 of its stored bytes.

    After corrupt data, the scan resumes at the next readable record. Neither the file nor any
    record has to fit in memory.

    A split from ``start`` to ``end`` yields the records that begin in it and any corrupt data that
    follows them, so splits can be scanned independently. If a split starts inside a record that
    embeds another archive uncompressed, the rest of that record is covered twice.
    """
    reader = _Reader(file)
    end = reader.size if end is None else min(end, reader.size)
    record = _find_next_record(reader, start, end if start else reader.size)
    if start and not record:
        return
    position = record.offset if start else 0
    while True:
        next_record_offset = record.offset if record else reader.size
        if position < next_record_offset:
            yield reader.extent(position, next_record_offset)
        if next_record_offset >= end:
            return
        yield record
        position = record.offset + record.length
        record = _find_next_record(reader, position, reader.size)


def _build_resource_record(
    url: bytes, html: bytes, captured_at: dt.datetime, row_key: str
) -> bytes:
    target_uri = quote(url, safe="%/:?#[]@!$&'()*+,;=")
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{target_uri} {captured_at} {digest} {row_key}"
    )
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{record_id.urn}>",
        f"WARC-Date: {captured_at:%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {target_uri}",
        f"WARC-Block-Digest: sha1:{digest}",
        "Content-Type: text/html",
        f"Content-Length: {len(html)}",
    )
    return "\r\n".join(header).encode() + _BLANK_LINE + html + _BLANK_LINE


def _find_next_record(reader: "_Reader", offset: int, end: int) -> Extent | None:
    """Return the first valid record starting in ``[offset, end)``, or None."""
    while offset < end:
        if record := _read_record_at(reader, offset):
            return record
        offset = reader.find(_GZIP_MAGIC, offset + 1, end)
    return None


def _read_record_at(reader: "_Reader", offset: int) -> Extent | None:
    """Return the gzip member at ``offset`` if it is a valid record matching its Content-Length."""
    decompressor = zlib.decompressobj(wbits=31)
    end = offset
    head = b""
    size = 0
    try:
        while not decompressor.eof and (compressed := reader.read(end, _INFLATE_BYTES)):
            decompressed = decompressor.decompress(compressed)
            head += decompressed[: _HEADER_BYTES - len(head)]
            size += len(decompressed)
            end += len(compressed) - len(decompressor.unused_data)
    except zlib.error:
        return None
    header = head.partition(_BLANK_LINE)[0]
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }
    block_size = str(size - len(header) - 2 * len(_BLANK_LINE))
    if not (
        decompressor.eof
        and version[:5] == "WARC/"
        and fields.get("content-length") == block_size
    ):
        return None
    return reader.extent(offset, end)._replace(
        is_record=True,
        record_id=fields.get("warc-record-id"),
        target_uri=fields.get("warc-target-uri"),
    )


class _Reader:
    """Buffered random-access reader that serves small reads from one cached block."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.size = file.size()
        self.start = 0
        self.block = b""

    def read(self, offset: int, num_bytes: int) -> bytes:
        end = min(offset + num_bytes, self.size)
        if offset < self.start or end > self.start + len(self.block):
            self.start, self.block = offset, self.file.read_at(_READ_BYTES, offset)
        return self.block[offset - self.start : end - self.start]

    def find(self, marker: bytes, offset: int, end: int) -> int:
        """Return the offset of the next ``marker``, or ``end`` if none starts before it."""
        for pos in range(offset, end, _INFLATE_BYTES):
            if (
                index := self.read(pos, _INFLATE_BYTES + len(marker)).find(marker)
            ) >= 0:
                return min(pos + index, end)
        return end

    def extent(self, start: int, end: int) -> Extent:
        hasher = hashlib.sha256()
        for pos in range(start, end, _READ_BYTES):
            hasher.update(self.read(pos, min(_READ_BYTES, end - pos)))
        return Extent(start, end - start, hasher.digest())
