"""Queries that run each job on a working copy of a data directory and read back its output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfline import schemas
from shelfline.dates import DateLike, span
from shelfline.operators.calendar import load_dates
from shelfline.plans import maintenance
from shelfline.plans.daily import backfill, run_daily
from shelfline.plans.extract import count_landed, extract
from shelfline.plans.late_files import is_late, reload_late
from shelfline.plans.load import archive_source, load, load_landed
from shelfline.plans.purge import purge
from shelfline.plans.refresh import refresh, union_marts
from shelfline.session import run_concurrently
from shelfline.sources import datasets
from shelfline.sources.dated_table import DatedTable
from shelfline.sources.paged_api import RecordedApi
from shelfline.workspace import materialize, new_folder


def extract_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every recorded run and return its outcome and the record count of its files."""
    api = _recorded_api(spark, data_dir)
    zone = datasets.new_raw_zone(spark)
    dates = load_dates(api.runs)
    outcomes = count_landed(zone, extract(zone, api, dates), dates)
    return outcomes.select("run_id", "load_date", "run_stamp", "outcome", "n_records")


def land_raw_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every recorded run and return the raw lines with their object keys and line numbers."""
    api = _recorded_api(spark, data_dir)
    zone = datasets.new_raw_zone(spark)
    extract(zone, api, load_dates(api.runs))
    return zone.read_numbered_lines(zone.dates())


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot table after every date of the landing bucket has been loaded."""
    zone = datasets.restore_raw_zone(spark, data_dir)
    warehouse = datasets.restore_warehouse(spark, data_dir)
    load_landed(warehouse, zone, zone.dates())
    return warehouse.snapshot.read()


def concurrent_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and refresh the same dates in two concurrent jobs and return the snapshot table."""
    zone = datasets.restore_raw_zone(spark, data_dir)
    warehouse = datasets.restore_warehouse(spark, data_dir)

    def load_and_refresh() -> None:
        refresh(warehouse, load_landed(warehouse, zone, zone.dates()).loaded)

    run_concurrently(spark, [load_and_refresh, load_and_refresh])
    return warehouse.snapshot.read()


def upsert_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole archive and return the snapshot table with each row's merge action."""
    lines = datasets.read_archive(spark, data_dir)
    warehouse = datasets.restore_warehouse(spark, data_dir)
    report = load(
        warehouse, archive_source(lines), load_dates(lines), audit=True
    ).require_records()
    unchanged = warehouse.snapshot.read(
        set(warehouse.snapshot.dates()).difference(report.loaded)
    )
    return report.actions.unionByName(unchanged.withColumn("action", lit("kept")))


def build_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stale daily counts mart over the snapshot's full date range and return it."""
    snapshot = datasets.read_snapshot(spark, data_dir)
    warehouse = datasets.new_warehouse(spark)
    mart = warehouse.mart("daily_counts")
    mart.overwrite(datasets.read_table(spark, data_dir, "stale_daily_counts"))
    refresh(warehouse, span(load_dates(snapshot)), ["daily_counts"], snapshot)
    return mart.read()


def build_avg_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average year mart after a full build and a daily rerun of the latest date."""
    snapshot = datasets.read_snapshot(spark, data_dir)
    warehouse = datasets.new_warehouse(spark)
    dates = load_dates(snapshot)
    refresh(warehouse, dates, ["avg_year"], snapshot)
    refresh(warehouse, dates[-1:], ["avg_year"], snapshot)
    return warehouse.mart("avg_year").read()


def mart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the summary mart: snapshot row counts by date, year and status."""
    snapshot = datasets.read_snapshot(spark, data_dir)
    warehouse = datasets.new_warehouse(spark)
    refresh(warehouse, load_dates(snapshot), ["summary"], snapshot)
    return warehouse.mart("summary").read()


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return all three marts for every date in the snapshot."""
    snapshot = datasets.read_snapshot(spark, data_dir)
    warehouse = datasets.new_warehouse(spark)
    refresh(warehouse, load_dates(snapshot), snapshot=snapshot)
    return union_marts(warehouse)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job end to end on the recorded runs and return all three marts."""
    api = _recorded_api(spark, data_dir)
    warehouse = datasets.new_warehouse(spark)
    run_daily(warehouse, datasets.new_raw_zone(spark), api, load_dates(api.runs))
    return union_marts(warehouse)


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = "2024-02-28",
    end: DateLike = "2024-03-15",
) -> DataFrame:
    """Backfill a date range from the archive and return all three marts."""
    warehouse = datasets.restore_warehouse(spark, data_dir)
    backfill(
        warehouse, archive_source(datasets.read_archive(spark, data_dir)), start, end
    )
    return union_marts(warehouse)


def reload_late_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the on-time lines, then reload dates with late files and return the change counts."""
    lines = datasets.read_archive(spark, data_dir)
    warehouse = datasets.new_warehouse(spark)
    on_time = lines.filter(~is_late())
    load(warehouse, archive_source(on_time), load_dates(on_time))
    return reload_late(warehouse, lines)


def parse_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw line, writing malformed and non-object lines to a quarantine table."""
    target = DatedTable(spark, new_folder(spark, "quarantine"), schemas.QUARANTINE)
    return maintenance.quarantine(datasets.read_archive(spark, data_dir), target)


def compact_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archived lines and return them with their position within each date."""
    compacted_zone = datasets.new_raw_zone(spark)
    maintenance.compact(
        datasets.read_table(spark, data_dir, "raw_lines"), compacted_zone
    )
    return maintenance.read_ordered_lines(compacted_zone)


def repair_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot deduplicated by title and date, with each key's original row count."""
    snapshot = datasets.read_snapshot(spark, data_dir)
    return maintenance.deduplicate_snapshot(
        snapshot, datasets.new_warehouse(spark).snapshot
    )


def purge_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge titles that were ever cancelled and return removed and remaining counts per date."""
    warehouse = datasets.restore_warehouse(spark, data_dir)
    snapshot = warehouse.snapshot
    archive = datasets.archive_table(spark, warehouse.root)
    archive.overwrite(datasets.read_table(spark, data_dir, "raw_lines"))
    refresh(warehouse, snapshot.dates())
    mart = warehouse.mart("daily_counts")
    before = materialize(_row_counts_by_date(lines=archive.read(), rows=mart.read()))
    purge(warehouse, archive, snapshot.read().filter(col("status") == "cancelled"))

    after = _row_counts_by_date(
        lines_left=archive.read(), rows_left=snapshot.read(), mart_total=mart.read()
    )
    row_counts = before.join(after, "load_date", "left").fillna(0)
    return row_counts.select(
        "load_date",
        (col("lines") - col("lines_left")).alias("lines_removed"),
        "lines_left",
        (col("rows") - col("rows_left")).alias("rows_removed"),
        "rows_left",
        "mart_total",
    )


def _row_counts_by_date(**tables: DataFrame) -> DataFrame:
    """Count rows per load date, one column per table. For marts, sum ``count_manga`` instead."""
    dfs = []
    for name, table in tables.items():
        row_count = col("count_manga") if "count_manga" in table.columns else lit(1)
        dfs.append(table.select("load_date", row_count.alias(name)))
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return unioned.groupBy("load_date").agg(
        *(F.sum(name).alias(name) for name in tables)
    )


def _recorded_api(spark: SparkSession, data_dir: str) -> RecordedApi:
    runs = datasets.read_runs(spark, data_dir)
    return RecordedApi(runs, datasets.read_request_log(spark, data_dir))
