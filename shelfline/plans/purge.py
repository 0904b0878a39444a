"""Purge titles from the archive, snapshot and marts so that a backfill cannot restore them."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from shelfline.functions import fields
from shelfline.functions.evaluation import prevent_pushdown
from shelfline.operators.calendar import load_dates
from shelfline.operators.marts import MARTS, summarize
from shelfline.operators.records import RECORD, parse_records
from shelfline.operators.skew import broadcast_if_small, join_skewed
from shelfline.plans.refresh import rebuild_marts
from shelfline.schemas import LINE_KEY
from shelfline.sources.dated_table import DatedTable
from shelfline.sources.warehouse import Warehouse
from shelfline.workspace import job_scope, materialize


def purge(warehouse: Warehouse, archive: DatedTable, titles: DataFrame) -> None:
    """Delete every archived record and snapshot row whose ``manga_id`` occurs in ``titles``.

    The landing bucket is not modified, but later loads skip these titles. Only affected partitions
    are rewritten. The snapshot is written last, so after a failure it still identifies the mart
    partitions to rebuild and the job is safe to rerun. Replaced files remain in each table's
    ``_replaced`` directory until the storage retention policy expires them.
    """
    with job_scope():
        titles = materialize(titles.select("manga_id").dropna().distinct())
        warehouse.mark_purged(titles)
        purge_ids = broadcast_if_small(titles)
        _purge_archive(archive, purge_ids)
        _purge_snapshot(warehouse, purge_ids)


def _purge_archive(archive: DatedTable, purge_ids: DataFrame) -> None:
    records = parse_records(archive.read()).withColumn(
        "manga_id", prevent_pushdown(fields.manga_id(RECORD))
    )
    matched = join_skewed(records, purge_ids, ["manga_id"], "semi")
    line_keys = materialize(matched.select(*LINE_KEY, "load_date"))
    if dates := load_dates(line_keys):
        retained = archive.read(dates).join(
            broadcast_if_small(line_keys), line_keys.columns, "anti"
        )
        archive.replace(retained, dates)


def _purge_snapshot(warehouse: Warehouse, purge_ids: DataFrame) -> None:
    """Purge the snapshot and marts. One scan finds the affected dates and their new aggregates."""
    flags = purge_ids.withColumn("is_listed", lit(True))

    def summarize_by_flag(df: DataFrame) -> DataFrame:
        return materialize(
            summarize(join_skewed(df, flags, ["manga_id"], "left"), "is_listed")
        )

    initial = warehouse.snapshot.read()
    counts = summarize_by_flag(initial)
    if dates := load_dates(counts.filter("is_listed")):
        with warehouse.writing(dates, *warehouse.tables.values()) as lease_check:
            current = warehouse.snapshot.read(dates)
            # Another job may have written these dates between the scan and acquiring the lease.
            if _partition_files(current, dates) != _partition_files(initial, dates):
                counts = summarize_by_flag(current)
            summary = counts.filter(isnull("is_listed")).drop("is_listed")
            rebuild_marts(warehouse, summary, dates, MARTS, lease_check)
            retained = join_skewed(current, purge_ids, ["manga_id"], "anti")
            warehouse.snapshot.replace(retained, dates, lease_check)


def _partition_files(df: DataFrame, dates: list[dt.date]) -> set[str]:
    """Return the files for ``dates`` as of when ``df`` was created. Writes never reuse names."""
    partition_dirs = {f"load_date={date}" for date in dates}
    return {file for file in df.inputFiles() if file.split("/")[-2] in partition_dirs}
