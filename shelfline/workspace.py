"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import contextlib
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from shelfline.paths import open_location, staging_area

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_FOLDERS_TO_RELEASE: ContextVar[list[str]] = ContextVar("folders_to_release")


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, used for intermediate results.

    Only a local session may omit ``spark.checkpoint.dir``; it falls back to a temporary directory
    that is deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and urlparse(configured_dir).path.rstrip("/") in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="shelfline-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    folder = f"{shared_folder(spark)}/{prefix}_{uuid.uuid4().hex}"
    _FOLDERS_TO_RELEASE.get([]).append(folder)
    return folder


@contextlib.contextmanager
def job_scope() -> Iterator[None]:
    """On exit, delete the scratch folders and tables created within the block.

    DataFrames backed by them become invalid, so write all results before the block exits.
    """
    folders: list[str] = []
    token = _FOLDERS_TO_RELEASE.set(folders)
    try:
        yield
    finally:
        _FOLDERS_TO_RELEASE.reset(token)
        for filesystem, path in map(open_location, folders):
            with contextlib.suppress(FileNotFoundError):
                filesystem.delete_dir(path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognize as empty."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write them to the shared folder so they survive executor loss.

    Unlike a checkpoint, a Parquet table is compressed, allows column pruning and has a known size.
    """
    return save(rows, new_folder(rows.sparkSession, "step"))


@contextlib.contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the block exits."""
    with staging_area(shared_folder(rows.sparkSession)) as folder:
        yield save(rows, f"{folder}/rows")


def save(rows: DataFrame, location: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads it."""
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextlib.contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors until the block exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
