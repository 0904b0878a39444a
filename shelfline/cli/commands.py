"""CLI subcommands. Each takes its name and help text from its function's name and docstring."""

import logging
from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from shelfline import schemas
from shelfline.cli import options
from shelfline.named_queries import QUERIES
from shelfline.plans import maintenance
from shelfline.plans.daily import backfill, load_resumably, run_daily
from shelfline.plans.extract import extract
from shelfline.plans.load import EmptyBatchError, load_landed
from shelfline.plans.purge import purge
from shelfline.plans.refresh import reconcile, refresh
from shelfline.sources.csv_export import csv_table
from shelfline.sources.datasets import archive_table, record_extracts
from shelfline.sources.dated_table import DatedTable
from shelfline.sources.live_api import Fetcher
from shelfline.sources.paged_api import PagedApi, RecordedApi, require_no_failures
from shelfline.sources.paging import RetryPolicy
from shelfline.sources.raw_zone import RawZone
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.arrivals import LoadOnArrival
from shelfline.streaming.landed_lines import (
    NewTitles,
    RecordVersions,
    StatusChanges,
    StatusCounts,
)
from shelfline.streaming.request_log import EndpointErrors, FailoverDelay

logger = logging.getLogger(__name__)

Job = Callable[[SparkSession, Namespace], None]


class Command(NamedTuple):
    """A subcommand's job function, argparse option settings and optional help epilog."""

    run: Job
    options: dict[str, dict]
    epilog: str | None


COMMANDS: dict[str, Command] = {}

# Maps each streaming job name to its class and input schema.
_STREAMING_JOBS = {
    "record_versions": (RecordVersions, schemas.RAW_LINES),
    "status_counts": (StatusCounts, schemas.RAW_LINES),
    "status_changes": (StatusChanges, schemas.RAW_LINES),
    "new_titles": (NewTitles, schemas.RAW_LINES),
    "endpoint_errors": (EndpointErrors, schemas.REQUEST_LOG),
    "failover_delay": (FailoverDelay, schemas.REQUEST_LOG),
}


def _register_command(
    settings: dict[str, dict], epilog: str | None = None
) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[job.__name__.lstrip("_")] = Command(job, settings, epilog)
        return job

    return register


@_register_command(options.WAREHOUSE)
def _init(spark: SparkSession, given: Namespace) -> None:
    """Create the namespace, snapshot table and marts if they do not exist."""
    _get_warehouse(spark, given).ensure_tables()


@_register_command(options.DATE_OPTIONS | options.BUCKET | options.API_OPTIONS)
def _extract(spark: SparkSession, given: Namespace) -> None:
    """Extract the catalogue from the paginated API into the raw zone as JSON Lines."""
    require_no_failures(
        extract(
            RawZone(spark, given.bucket),
            _fetch_api_responses(spark, given),
            given.dates,
        )
    )


@_register_command(options.DATE_OPTIONS | options.BUCKET)
def _ready(spark: SparkSession, given: Namespace) -> None:
    """Log raw zone file counts per date, and fail unless every date is ready to load."""
    readiness = sorted(RawZone(spark, given.bucket).readiness(given.dates).collect())
    for row in readiness:
        logger.info(
            "%s: %d objects, %d with data",
            row.load_date,
            row.n_objects,
            row.n_data_files,
        )
    if pending_dates := [str(row.load_date) for row in readiness if not row.ready]:
        raise EmptyBatchError(f"nothing has landed for {pending_dates}")


@_register_command(options.DATE_OPTIONS | options.BUCKET | options.WAREHOUSE)
def _load(spark: SparkSession, given: Namespace) -> None:
    """Upsert raw zone data for the given dates into the snapshot table."""
    raw_zone = RawZone(spark, given.bucket)
    load_landed(_get_warehouse(spark, given), raw_zone, given.dates).require_records()


@_register_command(options.DATE_OPTIONS | options.WAREHOUSE | options.MART_OPTIONS)
def _refresh(spark: SparkSession, given: Namespace) -> None:
    """Rebuild the marts for the given dates from the snapshot table."""
    refresh(_get_warehouse(spark, given), given.dates, given.marts)


@_register_command(
    options.DATE_OPTIONS | options.BUCKET | options.WAREHOUSE | options.API_OPTIONS
)
def _daily(spark: SparkSession, given: Namespace) -> None:
    """Run extract, load and refresh as a single job."""
    raw_zone = RawZone(spark, given.bucket)
    report = run_daily(
        _get_warehouse(spark, given),
        raw_zone,
        _fetch_api_responses(spark, given),
        given.dates,
    )
    require_no_failures(report.extracts)
    report.load.require_records()


@_register_command(
    options.DATE_OPTIONS | options.BUCKET | options.WAREHOUSE | options.RUN_NAME_OPTIONS
)
def _resume(spark: SparkSession, given: Namespace) -> None:
    """Load and refresh, skipping steps already completed under the same run name."""
    read_lines = RawZone(spark, given.bucket).read_lines
    load_resumably(
        _get_warehouse(spark, given), read_lines, given.dates, given.run_name
    )


@_register_command(options.DATE_RANGE_OPTIONS | options.BUCKET | options.WAREHOUSE)
def _backfill(spark: SparkSession, given: Namespace) -> None:
    """Reprocess a date range from the existing raw zone files."""
    read_lines = RawZone(spark, given.bucket).read_lines
    backfill(_get_warehouse(spark, given), read_lines, given.start, given.end)


@_register_command(
    options.BUCKET | options.WAREHOUSE | options.MART_OPTIONS | options.TRIGGER_OPTIONS
)
def _watch(spark: SparkSession, given: Namespace) -> None:
    """Load and refresh every date for which new files have landed."""
    job = LoadOnArrival(
        _get_warehouse(spark, given), RawZone(spark, given.bucket), given.marts
    )
    job.watch(given.every).awaitTermination()


@_register_command(
    {
        "name": {"choices": list(_STREAMING_JOBS)},
        "--input": options.folder("the watched Parquet files"),
    }
    | options.WAREHOUSE
    | options.TRIGGER_OPTIONS
)
def _stream(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job on a directory of incoming raw lines or request logs."""
    job_class, schema = _STREAMING_JOBS[given.name]
    warehouse = _get_warehouse(spark, given)
    static_tables = (
        {"snapshot": warehouse.snapshot.read()} if job_class is NewTitles else {}
    )
    job = job_class(spark, f"{warehouse.root}/{given.name}", **static_tables)
    job.start(
        spark.readStream.schema(schema).parquet(given.input), given.every
    ).awaitTermination()


@_register_command(options.DATE_OPTIONS | options.BUCKET | options.WAREHOUSE)
def _archive(spark: SparkSession, given: Namespace) -> None:
    """Copy raw lines for the given dates into the warehouse archive table used by audits."""
    target = archive_table(spark, given.warehouse)
    maintenance.archive(RawZone(spark, given.bucket), given.dates, target)


@_register_command(options.DATE_OPTIONS | options.BUCKET | options.OUTPUT)
def _quarantine(spark: SparkSession, given: Namespace) -> None:
    """Write rejected raw lines to a quarantine table with their location and rejection reason."""
    lines = RawZone(spark, given.bucket).read_numbered_lines(given.dates)
    maintenance.quarantine(lines, DatedTable(spark, given.output, schemas.QUARANTINE))


@_register_command(options.DATE_OPTIONS | options.BUCKET | options.OUTPUT)
def _compact(spark: SparkSession, given: Namespace) -> None:
    """Deduplicate raw lines for the given dates and write them to a new bucket."""
    lines = RawZone(spark, given.bucket).read_lines(given.dates)
    maintenance.compact(lines, RawZone(spark, given.output))


@_register_command(options.DATE_OPTIONS | options.WAREHOUSE)
def _repair(spark: SparkSession, given: Namespace) -> None:
    """Deduplicate the snapshot table by title and date, then refresh the marts."""
    warehouse = _get_warehouse(spark, given)
    with warehouse.writing(given.dates, warehouse.snapshot) as lock:
        maintenance.deduplicate_snapshot(
            warehouse.snapshot.read(given.dates), warehouse.snapshot, lock
        )
    refresh(warehouse, given.dates)


@_register_command(
    {"--titles": options.folder("Parquet files with a manga_id column")}
    | options.WAREHOUSE
)
def _purge(spark: SparkSession, given: Namespace) -> None:
    """Delete the listed titles from the archive, the snapshot table and the marts."""
    archive = archive_table(spark, given.warehouse)
    purge(_get_warehouse(spark, given), archive, spark.read.parquet(given.titles))


@_register_command(options.DATE_OPTIONS | options.WAREHOUSE | options.OUTPUT)
def _export(spark: SparkSession, given: Namespace) -> None:
    """Export snapshot partitions for the given dates as CSV."""
    snapshot = _get_warehouse(spark, given).snapshot.read(given.dates)
    csv_table(spark, given.output).replace(snapshot, given.dates)


@_register_command(options.WAREHOUSE)
def _status(spark: SparkSession, given: Namespace) -> None:
    """Show snapshot row counts alongside mart totals for the latest dates."""
    reconcile(_get_warehouse(spark, given)).orderBy("load_date", ascending=False).show()


@_register_command(
    {
        "name": {
            "choices": sorted(QUERIES),
            "metavar": "NAME",
            "help": "one of the queries below",
        },
        "--data": options.folder("a warehouse, or a folder of Parquet dumps"),
    }
    | options.OUTPUT,
    epilog="\n".join(f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()),
)
def _query(spark: SparkSession, given: Namespace) -> None:
    """Run a named query on a data directory and write its result as Parquet."""
    QUERIES[given.name](spark, given.data).write.parquet(given.output)


def _get_warehouse(spark: SparkSession, given: Namespace) -> Warehouse:
    return Warehouse(spark, given.warehouse, given.namespace, given.wait)


def _fetch_api_responses(spark: SparkSession, given: Namespace) -> RecordedApi:
    retry_policy = RetryPolicy(given.retries, given.backoff, given.timeout)
    fetcher = Fetcher(given.connections, given.rate, max_pages=given.max_pages)
    api = PagedApi(
        given.primary, given.fallback, given.page_size, retry_policy, fetcher
    )
    runs, request_log = api.fetch(spark, given.dates)
    if given.log_to:
        record_extracts(runs, request_log, given.log_to)
    return RecordedApi(runs, request_log, retry_policy)
