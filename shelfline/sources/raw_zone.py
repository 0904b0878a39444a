"""The raw zone: JSON Lines objects under ``raw/manga/load_date=YYYY-MM-DD/``."""

import datetime as dt
import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_if,
    instr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    try_validate_utf8,
    url_decode,
    when,
)

from shelfline.dates import Dates, parse_dates
from shelfline.functions.coercion import coerce_date
from shelfline.operators.records import is_blank
from shelfline.operators.skew import broadcast_if_small
from shelfline.paths import open_location, qualified
from shelfline.sources import objects
from shelfline.sources.dated_table import date_folder, folder_dates
from shelfline.workspace import materialize, empty_dataframe

logger = logging.getLogger(__name__)

DATA_SUFFIX = ".jsonl"

_DATA_FILES = {"recursiveFileLookup": "true", "pathGlobFilter": f"*{DATA_SUFFIX}"}
_SPLIT_LINES = "object_key string, split_start bigint, position bigint, line string"
# File and folder names that Spark's file sources either skip or fail on.
_HIDDEN_NAME = r"/[_.]|:|\._COPYING_/"


class RawZone:
    """Landing zone for extracts, located under ``prefix`` in the bucket at ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = "raw/manga"
    ) -> None:
        self.spark = spark
        self.root = qualified(root)
        self.prefix = prefix
        self.location = f"{self.root}/{prefix}"

    def dates(self) -> list[dt.date]:
        """Return the load dates that have a partition folder."""
        return folder_dates(self.location)

    def key_in(self, load_date: Column, name: Column) -> Column:
        """Build the object key for ``name`` in the ``load_date`` partition."""
        return concat(lit(f"{self.prefix}/load_date="), load_date, lit("/"), name)

    def list_objects(self, dates: Dates | None = None) -> DataFrame:
        """List objects with their load date, size, modification time and ``is_data`` flag.

        Lists all dates by default. Runs still marked as incomplete are excluded.
        """
        return _exclude_incomplete_runs(
            self._list([self.prefix])
            if dates is None
            else self._list_dates(parse_dates(dates))
        )

    def readiness(self, dates: Dates) -> DataFrame:
        """Report whether any object has landed for each date, plus data file count and size.

        A date whose folder is missing or cannot be listed is not ready.
        """
        dates = parse_dates(dates)
        listing = _exclude_incomplete_runs(self._list_dates(dates, skip_errors=True))
        dates_df = self.spark.createDataFrame(
            pa.table({"load_date": pa.array(dates, pa.date32())})
        )
        has_data = col("is_data") & (col("size_bytes") > 0)
        by_date = listing.unionByName(dates_df, allowMissingColumns=True).groupBy(
            "load_date"
        )
        return by_date.agg(
            count("object_key").alias("n_objects"),
            (count("object_key") > 0).alias("ready"),
            count_if(has_data).alias("n_data_files"),
            F.sum(when(has_data, col("size_bytes")).otherwise(0)).alias("data_bytes"),
        )

    def read_lines(self, dates: Dates) -> DataFrame:
        """Read the lines of the data files for ``dates`` without a shuffle.

        The partitions are listed first; dates with no objects are logged and produce no rows.
        ``line_no`` is a struct of ``split_start`` and ``position``. It orders lines within an
        object, which is sufficient for loading. ``line`` is null for invalid UTF-8.
        """
        return self._as_lines(
            self._split_lines(dates), struct("split_start", "position")
        )

    def read_files(self, files: DataFrame) -> DataFrame:
        """Like ``read_lines``, but read only ``files``, a subset of the ``list_objects`` output."""
        lines = objects.read_object_lines(files, self.root)
        return self._as_lines(lines, struct("split_start", "position"))

    def read_numbered_lines(self, dates: Dates) -> DataFrame:
        """Like ``read_lines``, but ``line_no`` is the 1-based line number within each object.

        Blank lines count towards the numbering. Positions are consecutive within a split, so
        adding a per-split offset converts them to line numbers.
        """
        lines = self._split_lines(dates)
        split_key = ["object_key", "split_start"]
        running_count = F.sum(count("*")).over(
            Window.partitionBy("object_key").orderBy("split_start")
        )
        offsets = lines.groupBy(split_key).agg(
            (running_count - F.max("position")).alias("shift")
        )
        with_offsets = lines.join(broadcast_if_small(materialize(offsets)), split_key)
        return self._as_lines(with_offsets, col("position") + col("shift"))

    def _list_dates(self, dates: list[dt.date], skip_errors: bool = False) -> DataFrame:
        return self._list(
            [date_folder(self.prefix, date) for date in dates], skip_errors
        )

    def _list(self, folders: list[str], skip_errors: bool = False) -> DataFrame:
        folders_df = self.spark.createDataFrame(
            pa.table({"object_key": pa.array(folders, pa.string())})
        )
        key = col("object_key")
        listing = objects.list_objects(folders_df, self.root, skip_errors)
        with_date = listing.withColumn("load_date", self._date_of(key))
        return with_date.withColumn(
            "is_data", isnotnull("load_date") & key.endswith(DATA_SUFFIX)
        )

    def _split_lines(self, dates: Dates) -> DataFrame:
        dates = parse_dates(dates)
        key = col("object_key")
        by_date = self._list_dates(dates).groupBy("load_date")
        partitions = by_date.agg(
            bool_or(col("is_data") & self._is_hidden(key)).alias("has_hidden"),
            collect_set(when(_is_incomplete_marker(key), _parent_folder(key))).alias(
                "incomplete"
            ),
        ).collect()
        for date in sorted(set(dates).difference(row.load_date for row in partitions)):
            logger.warning("%s: no raw object has landed", date)
        if not partitions:
            return empty_dataframe(self.spark, _SPLIT_LINES)
        lines = self._visible_lines(sorted(row.load_date for row in partitions))
        if dates_with_hidden := [row.load_date for row in partitions if row.has_hidden]:
            hidden_files = self._list_dates(dates_with_hidden).filter(
                col("is_data") & self._is_hidden(key)
            )
            lines = lines.unionByName(
                objects.read_object_lines(hidden_files, self.root)
            )
        if incomplete_folders := [
            folder for row in partitions for folder in row.incomplete
        ]:
            lines = lines.filter(~_parent_folder(key).isin(incomplete_folders))
        return lines

    def _visible_lines(self, dates: list[dt.date]) -> DataFrame:
        folders = [date_folder(self.location, date) for date in dates]
        key = self._key_of(
            url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        )
        text_df = self.spark.read.text(folders, **_DATA_FILES)
        return text_df.filter(~self._is_hidden(key)).select(
            key.alias("object_key"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )

    def _as_lines(self, lines: DataFrame, line_no: Column) -> DataFrame:
        date_start = len(f"{self.prefix}/load_date=") + 1
        return lines.filter(~is_blank(col("line"))).select(
            "object_key",
            line_no.alias("line_no"),
            substring("object_key", date_start, 10).cast("date").alias("load_date"),
            try_validate_utf8("line").alias("line"),
        )

    def _key_of(self, uri: Column) -> Column:
        _, root_path = open_location(self.root)
        key_start = instr(uri, f"{root_path}/{self.prefix}/") + len(root_path) + 1
        return substr(uri, key_start)

    def _below_prefix(self, key: Column) -> Column:
        return substr(key, lit(len(self.prefix) + 1))

    def _date_of(self, key: Column) -> Column:
        return coerce_date(
            regexp_extract(self._below_prefix(key), r"\A/load_date=([^/]*)/", 1)
        )

    def _is_hidden(self, key: Column) -> Column:
        return self._below_prefix(key).rlike(_HIDDEN_NAME)


def _is_incomplete_marker(key: Column) -> Column:
    return key.endswith(f"/{objects.INCOMPLETE_MARKER}")


def _parent_folder(key: Column) -> Column:
    return regexp_replace(key, r"/[^/]*\z", "")


def _exclude_incomplete_runs(listing: DataFrame) -> DataFrame:
    """Filter out objects whose folder contains an incomplete-run marker.

    The listing is materialized first because markers and files must come from the same listing.
    """
    key = col("object_key")
    listing = materialize(listing).withColumn("folder", _parent_folder(key))
    incomplete_folders = listing.filter(_is_incomplete_marker(key)).select("folder")
    return listing.join(incomplete_folders, "folder", "anti").drop("folder")
