"""A data folder: the request log, the raw zone and the stored tables, as Parquet tables.

A table is either a dump ``NAME.parquet`` or a folder ``NAME`` that the jobs keep, so the root of a
warehouse is a data folder too.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas
from shelfline.operators.calendar import load_dates, filter_by_dates
from shelfline.operators.skew import ensure_parallelism
from shelfline.paths import child_folders
from shelfline.session import configure
from shelfline.sources.dated_table import DatedTable
from shelfline.sources.objects import write_ordered_objects
from shelfline.sources.raw_zone import RawZone
from shelfline.sources.warehouse import Warehouse
from shelfline.workspace import new_folder

DATA_TABLES = {
    "extract_runs": schemas.RUNS,
    "api_responses": schemas.REQUEST_LOG,
    "raw_files": schemas.RAW_FILES,
    "raw_lines": schemas.RAW_LINES,
    "ods_manga": schemas.SNAPSHOT,
    "stale_daily_counts": schemas.DAILY_COUNTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a data directory."""
    if table := _dated_table(configure(spark), data_dir, name):
        return table.read()
    relative_path = name if name in child_folders(data_dir) else f"{name}.parquet"
    return spark.read.schema(DATA_TABLES[name]).parquet(f"{data_dir}/{relative_path}")


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily snapshot table written by previous loads."""
    return read_table(spark, data_dir, "ods_manga")


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest snapshot date from one warehouse partition or a filtered scan of a dump."""
    if table := _dated_table(spark, data_dir, "ods_manga"):
        return table.read(table.dates()[-1:])
    snapshot = read_snapshot(spark, data_dir)
    return filter_by_dates(snapshot, load_dates(snapshot)[-1:])


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw archive, one row per line, with enough partitions to parse on every core."""
    return ensure_parallelism(read_table(spark, data_dir, "raw_lines"))


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all started extract runs, with their dates, page sizes and endpoints."""
    return read_table(spark, data_dir, "extract_runs")


def read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the HTTP requests and responses logged by extract runs."""
    return read_table(spark, data_dir, "api_responses")


def record_extracts(runs: DataFrame, request_log: DataFrame, data_dir: str) -> None:
    """Append extract runs and their request log to a data directory for audits and replays."""
    request_log.write.parquet(f"{data_dir}/api_responses", mode="append")
    runs.write.parquet(f"{data_dir}/extract_runs", mode="append")


def archive_table(spark: SparkSession, data_dir: str) -> DatedTable:
    """Return the raw archive table that the jobs maintain in a data directory."""
    return DatedTable(spark, f"{data_dir}/raw_lines", schemas.RAW_LINES)


def new_raw_zone(spark: SparkSession) -> RawZone:
    """Create an empty raw zone in the shared working directory."""
    return RawZone(spark, new_folder(spark, "bucket"))


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared working directory."""
    return Warehouse(spark, new_folder(spark, "warehouse"))


def restore_raw_zone(spark: SparkSession, data_dir: str) -> RawZone:
    """A working copy of the dumped landing bucket, with every object as a file."""
    zone = new_raw_zone(spark)
    write_ordered_objects(read_table(spark, data_dir, "raw_files"), zone.root)
    return zone


def restore_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Restore the snapshot dump into a new warehouse with empty marts."""
    warehouse = new_warehouse(spark)
    warehouse.snapshot.overwrite(read_snapshot(spark, data_dir))
    return warehouse


def _dated_table(spark: SparkSession, data_dir: str, name: str) -> DatedTable | None:
    table = DatedTable(spark, f"{data_dir}/{name}", DATA_TABLES[name])
    return table if table.dates() else None
