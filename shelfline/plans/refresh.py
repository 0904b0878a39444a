"""The mart jobs: rebuild date partitions of the aggregate tables from the snapshot."""

import datetime as dt
from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from shelfline.dates import Dates, parse_dates
from shelfline.operators.calendar import filter_by_dates
from shelfline.operators.marts import MARTS, summarize
from shelfline.session import run_concurrently
from shelfline.sources.dated_table import LeaseCheck
from shelfline.sources.warehouse import Warehouse
from shelfline.workspace import staged


def refresh(
    warehouse: Warehouse,
    dates: Dates,
    marts: Collection[str] = tuple(MARTS),
    snapshot: DataFrame | None = None,
) -> None:
    """Rebuild ``dates`` in ``marts`` (all by default). Dates without snapshot rows are cleared.

    ``snapshot`` defaults to the warehouse's snapshot table. It is scanned once, and the marts are
    then written concurrently.
    """
    dates = parse_dates(dates)
    with warehouse.writing(dates, *map(warehouse.mart, marts)) as lease_check:
        if not dates:
            return
        df = (
            warehouse.snapshot.read(dates)
            if snapshot is None
            else filter_by_dates(snapshot, dates)
        )
        with staged(summarize(df)) as summary:
            rebuild_marts(warehouse, summary, dates, marts, lease_check)


def rebuild_marts(
    warehouse: Warehouse,
    summary: DataFrame,
    dates: list[dt.date],
    marts: Collection[str],
    lease_check: LeaseCheck,
) -> None:
    """Rewrite mart partitions from a materialised ``summary``. The caller must hold the lease."""
    writes = [
        partial(warehouse.mart(name).replace, MARTS[name](summary), dates, lease_check)
        for name in marts
    ]
    run_concurrently(warehouse.spark, writes)


def union_marts(warehouse: Warehouse) -> DataFrame:
    """Union the three stored marts, labelled by a ``mart`` column. Missing columns are null."""
    marts = [
        warehouse.mart(name).read().withColumn("mart", lit(name)) for name in MARTS
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), marts
    )
    return unioned.select(
        "mart", "load_date", "year", "status", "count_manga", "avg_year"
    )


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return the snapshot row count alongside the marts' totals and row counts per load date.

    When the marts are up to date, ``summary_total`` and ``daily_total`` equal ``snapshot_rows``.
    """
    mart = col("mart")
    unioned = union_marts(warehouse).unionByName(
        warehouse.snapshot.read().select("load_date"), allowMissingColumns=True
    )
    return unioned.groupBy("load_date").agg(
        count_if(mart.isNull()).alias("snapshot_rows"),
        F.sum(when(mart == "summary", col("count_manga"))).alias("summary_total"),
        F.sum(when(mart == "daily_counts", col("count_manga"))).alias("daily_total"),
        count_if(mart == "summary").alias("summary_rows"),
        count_if(mart == "avg_year").alias("avg_rows"),
    )
