"""Tables partitioned by logical date into ``load_date=YYYY-MM-DD`` directories."""

import contextlib
import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shelfline.dates import Dates, parse_date, parse_dates
from shelfline.operators.calendar import filter_by_dates
from shelfline.paths import child_folders
from shelfline.sources.swap import pending_swaps, swap_in
from shelfline.workspace import empty_dataframe

# Callback that raises if the job is no longer allowed to write, e.g. after losing its lease.
LeaseCheck = Callable[[], None]


def date_folder(location: str, date: dt.date) -> str:
    """Return the partition path for a date."""
    return f"{location}/{_folder_name(date)}"


def folder_dates(location: str, date_filter: Dates | None = None) -> list[dt.date]:
    """List the valid partition dates in ``location``, optionally restricted to ``date_filter``."""
    return _parse_folder_dates(child_folders(location), date_filter)


@dataclass(frozen=True)
class DatedTable:
    """A table partitioned by load date and updated at partition granularity."""

    spark: SparkSession
    location: str
    schema: str
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def dates(self) -> list[dt.date]:
        """List the partition dates, including those in pending swaps."""
        pending_partitions = [
            name for swap in pending_swaps(self.location) for name in swap.new
        ]
        return _parse_folder_dates([*pending_partitions, *child_folders(self.location)])

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the given dates (all by default), listing files only in those partitions.

        An interrupted overwrite is visible in either all of its partitions or none.
        """
        swaps = {
            name: swap for swap in pending_swaps(self.location) for name in swap.new
        }
        paths_by_root = defaultdict(list)
        for date in _parse_folder_dates([*swaps, *child_folders(self.location)], dates):
            name, partition_paths = _folder_name(date), [
                (self.location, date_folder(self.location, date))
            ]
            for root, path in (
                swaps[name].data_files(name) if name in swaps else partition_paths
            ):
                paths_by_root[root].append(path)
        dfs = [self._scan(root, paths) for root, paths in paths_by_root.items()]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_dataframe(self.spark, self.schema)
        )

    def overwrite(
        self,
        df: DataFrame,
        lease_check: LeaseCheck | None = None,
        dates_to_clear: Dates = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from this table.

        Any other partitions in ``dates_to_clear`` are emptied. The write is atomic: if it fails or
        is interrupted, either all partitions keep their old rows or the whole write is committed.
        ``lease_check`` is called immediately before the commit.
        """
        partitions_to_clear = map(
            _folder_name, set(self.dates()).intersection(parse_dates(dates_to_clear))
        )
        swap_in(self.location, self._writer(df).save, partitions_to_clear, lease_check)

    def replace(
        self, df: DataFrame, dates: Dates, lease_check: LeaseCheck | None = None
    ) -> None:
        """Overwrite the ``dates`` partitions from ``df``, emptying any with no matching rows."""
        dates = parse_dates(dates)
        self.overwrite(filter_by_dates(df, dates), lease_check, dates)

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions. An interruption may leave a partial write."""
        self._writer(df).save(self.location)

    def _scan(self, root: str, paths: list[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return reader.load(paths, basePath=root, **self.read_options).select(
            self.columns
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer that rebalances large partitions into many files and small ones into one."""
        rebalanced = df.to(StructType.fromDDL(self.schema)).hint(
            "rebalance", "load_date"
        )
        writer = rebalanced.write.format(self.file_format).options(**self.write_options)
        return writer.partitionBy("load_date").mode("append")


def _folder_name(date: dt.date) -> str:
    return f"load_date={date}"


def _parse_folder_dates(
    folders: list[str], date_filter: Dates | None = None
) -> list[dt.date]:
    dates = set()
    for name in folders:
        if name.startswith("load_date="):
            with contextlib.suppress(ValueError):
                dates.add(parse_date(name.removeprefix("load_date=")))
    return sorted(
        dates if date_filter is None else dates.intersection(parse_dates(date_filter))
    )
