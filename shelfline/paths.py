"""File system operations on Spark paths that Spark's readers and writers do not provide.

Locations are opened on the driver with the session's Hadoop configuration, so Spark and Arrow
access the same storage. The resulting file system can be serialised and sent to executors.
"""

import contextlib
import os
import posixpath
import re
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

# Subdirectory for uncommitted files. Spark's readers ignore it because of the leading underscore.
STAGING_FOLDER = "_staging"

_S3_LOCATION = re.compile(r"s3[an]?://(([^/]+).*)", re.DOTALL)
# Maps Arrow's S3 options to their Hadoop config keys, without the "fs.s3a." prefix.
_S3_SETTINGS = {
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
}


def qualified(location: str) -> str:
    """``location`` with a scheme. A path without one lies on the session's ``fs.defaultFS``."""
    if location.startswith("file:"):
        return "file:" + os.path.abspath(re.sub(r"\Afile:/*", "/", location))
    if "://" in location:
        return location.rstrip("/")
    default_fs = _hadoop_setting("fs.defaultFS") or "file:"
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(location)}"
    home_dir = f"/user/{SparkSession.active().sparkContext.sparkUser()}"
    return default_fs.rstrip("/") + posixpath.normpath(
        posixpath.join(home_dir, location)
    )


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and the path within it."""
    location = qualified(location)
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    if s3_match := _S3_LOCATION.fullmatch(location):
        return fs.S3FileSystem(**_s3_options(s3_match[2])), s3_match[1]
    return fs.FileSystem.from_uri(location)


def make_folder(location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = open_location(location)
    filesystem.create_dir(path)


def child_folders(location: str) -> list[str]:
    """List the directory names directly under ``location``; empty if it does not exist."""
    return _list_children(location, fs.FileType.Directory)


def child_files(location: str) -> list[str]:
    """List the file names directly under ``location``; empty if it does not exist."""
    return _list_children(location, fs.FileType.File)


def read_text_file(location: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    filesystem, path = open_location(location)
    with contextlib.suppress(FileNotFoundError), filesystem.open_input_stream(
        path
    ) as stream:
        return stream.read().decode()
    return None


def write_note(location: str, text: str) -> None:
    """Write a small text file atomically, using a dot-prefixed temporary file."""
    filesystem, path = open_location(location)
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(text.encode())
    filesystem.move(temp_path, path)


@contextlib.contextmanager
def staging_area(root: str) -> Iterator[str]:
    """Yield a new staging directory under ``root`` and delete it on exit."""
    location = f"{root}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
    filesystem, path = open_location(location)
    filesystem.create_dir(path)
    try:
        yield location
    finally:
        filesystem.delete_dir(path)


def _list_children(location: str, file_type: fs.FileType) -> list[str]:
    filesystem, path = open_location(location)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(entry.base_name for entry in entries if entry.type == file_type)


def _hadoop_setting(name: str) -> str | None:
    try:
        spark = SparkSession.active()
    except PySparkRuntimeError:
        return None
    return spark.conf.get(
        name, None
    ) or spark.sparkContext._jsc.hadoopConfiguration().get(name)


def _s3_options(bucket: str) -> dict:
    def get_conf(name: str) -> str | None:
        bucket_override = _hadoop_setting(f"fs.s3a.bucket.{bucket}.{name}")
        return bucket_override or _hadoop_setting(f"fs.s3a.{name}")

    options = {
        option: value
        for option, name in _S3_SETTINGS.items()
        if (value := get_conf(name))
    }
    return options | {
        "scheme": "http" if get_conf("connection.ssl.enabled") == "false" else "https",
        "force_virtual_addressing": get_conf("path.style.access") != "true",
    }
