"""Warehouse storage for the snapshot table and its three marts."""

import contextlib
import json
import re
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas
from shelfline.dates import Dates, parse_dates
from shelfline.paths import child_files, make_folder, qualified
from shelfline.session import configure
from shelfline.sources.dated_table import DatedTable, LeaseCheck, folder_dates
from shelfline.sources.lease import lease
from shelfline.sources.swap import finish_swaps

SNAPSHOT_TABLE = "ods_manga"
TABLE_SCHEMAS = {
    SNAPSHOT_TABLE: schemas.SNAPSHOT,
    "dm_manga_summary": schemas.SUMMARY,
    "dm_manga_daily_counts": schemas.DAILY_COUNTS,
    "dm_manga_avg_year": schemas.AVG_YEAR,
}


class Warehouse:
    """Parquet tables under ``root``, partitioned by load date.

    The files are the source of truth, so jobs need no shared metastore. For SQL users, the tables
    are also registered in the session catalog under ``namespace``, which defaults to the root
    folder's name. A writer blocks while another active job holds a lease on its dates, for at most
    ``wait_seconds`` if set.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str | None = None,
        wait_seconds: float | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.wait_seconds = wait_seconds
        self.root = qualified(root)
        self.namespace = re.sub(
            r"[^0-9A-Za-z]", "_", namespace or self.root.rpartition("/")[2]
        )
        self.tables = {
            name: DatedTable(spark, f"{self.root}/{name}", schema)
            for name, schema in TABLE_SCHEMAS.items()
        }
        self._purged = f"{self.root}/purged_titles"
        self._ensured = False

    @property
    def snapshot(self) -> DatedTable:
        """The daily snapshot table."""
        return self.tables[SNAPSHOT_TABLE]

    def mart(self, name: str) -> DatedTable:
        """Return a mart table by name: ``summary``, ``daily_counts`` or ``avg_year``."""
        return self.tables[f"dm_manga_{name}"]

    def without_purged(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``manga_id`` has been purged from this warehouse."""
        if not child_files(self._purged):
            return df
        purged_ids = self.spark.read.schema("manga_id string").parquet(self._purged)
        return df.join(purged_ids, "manga_id", "anti")

    def mark_purged(self, titles: DataFrame) -> None:
        """Record each ``manga_id`` in ``titles`` as purged so that future loads exclude it."""
        if not (new_ids := self.without_purged(titles.select("manga_id"))).isEmpty():
            new_ids.write.parquet(self._purged, mode="append")

    def ensure_tables(self) -> None:
        """Create the namespace and tables if they do not exist, preserving existing data."""
        if self._ensured:
            return
        self._require_own_namespace()
        self._create(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` {_location(self.root)}"
        )
        for name, table in self.tables.items():
            make_folder(table.location)
            self._create(
                f"CREATE TABLE IF NOT EXISTS `{self.namespace}`.{name} ({table.schema}) "
                f"USING parquet PARTITIONED BY (load_date) {_location(table.location)}"
            )
            self._register_dates(name)
        self._ensured = True

    def inventory(self) -> DataFrame:
        """Count rows per table and load date, querying through the catalog as a SQL user would."""
        self.ensure_tables()
        count_queries = (
            f"SELECT '{name}' AS table_name, load_date, count(*) AS n_rows "
            f"FROM `{self.namespace}`.{name} GROUP BY load_date"
            for name in self.tables
        )
        return self.spark.sql(" UNION ALL ".join(count_queries))

    @contextlib.contextmanager
    def writing(self, dates: Dates, *tables: DatedTable) -> Iterator[LeaseCheck]:
        """Acquire the write lease on ``dates``; on success, register the partitions in the catalog.

        Swaps left pending by interrupted jobs are finished first. Pass the yielded lease check to
        every write.
        """
        dates = parse_dates(dates)
        self.ensure_tables()
        with lease(f"{self.root}/_leases", dates, self.wait_seconds) as lease_check:
            for table in self.tables.values():
                finish_swaps(table.location)
            yield lease_check
            for name, table in self.tables.items():
                if table in tables:
                    self._register_dates(name, dates)

    def _create(self, statement: str) -> None:
        try:
            self.spark.sql(statement)
        except AnalysisException as error:
            # IF NOT EXISTS does not prevent a race with another job creating the same object.
            if "ALREADY_EXISTS" not in (error.getCondition() or ""):
                raise

    def _require_own_namespace(self) -> None:
        table = f"`{self.namespace}`.{SNAPSHOT_TABLE}"
        if self.spark.catalog.tableExists(table):
            [[description]] = self.spark.sql(
                f"DESCRIBE EXTENDED {table} AS JSON"
            ).collect()
            location = unquote(json.loads(description)["location"])
            if (
                urlparse(location).path
                != urlparse(unquote(self.snapshot.location)).path
            ):
                raise ValueError(
                    f"{table} lies at {location}; choose another namespace"
                )

    def _register_dates(self, name: str, dates: Dates | None = None) -> None:
        existing_dates = folder_dates(self.tables[name].location, dates)
        if existing_dates:
            partitions = " ".join(
                f"PARTITION (load_date = '{date}')" for date in existing_dates
            )
            self.spark.sql(
                f"ALTER TABLE `{self.namespace}`.{name} ADD IF NOT EXISTS {partitions}"
            )
            self.spark.catalog.refreshTable(f"`{self.namespace}`.{name}")


def _location(path: str) -> str:
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
