"""Maintenance jobs: archive, quarantine and compact raw lines, and deduplicate the snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    lit,
    spark_partition_id,
    struct,
    when,
)

from shelfline.dates import Dates, parse_dates
from shelfline.functions.evaluation import prevent_pushdown
from shelfline.operators.records import classify_lines, is_blank, get_rejected_lines
from shelfline.operators.skew import join_skewed, number_rows
from shelfline.operators.versions import daily_rows
from shelfline.schemas import LINE_KEY, SNAPSHOT_COLUMNS
from shelfline.sources.dated_table import DatedTable, LeaseCheck
from shelfline.sources.objects import write_ordered_objects
from shelfline.sources.raw_zone import DATA_SUFFIX, RawZone
from shelfline.workspace import materialize


def archive(zone: RawZone, dates: Dates, target: DatedTable) -> None:
    """Archive the raw lines for ``dates`` for auditing, with file, line number and landing time."""
    dates = parse_dates(dates)
    landed_at = col("modified_at").alias("landed_at")
    landing_times = zone.list_objects(dates).select("object_key", landed_at)
    target.overwrite(
        join_skewed(zone.read_numbered_lines(dates), landing_times, ["object_key"])
    )


def quarantine(lines: DataFrame, target: DatedTable) -> DataFrame:
    """Write the lines that a load rejects to ``target`` and return every line's classification."""
    invalid_line = when(col("verdict") != "record", col("line"))
    classified = materialize(classify_lines(lines).withColumn("line", invalid_line))
    target.overwrite(get_rejected_lines(classified))
    return classified.select(*LINE_KEY, "load_date", "verdict", "n_members")


def compact(lines: DataFrame, target: RawZone) -> None:
    """Compact raw lines into an empty zone, keeping the last occurrence of each line per date.

    Line order is preserved, so loading the output produces the same snapshot. Range partitioning
    keeps file sizes even, regardless of how large a date is.
    """
    if target.dates():
        raise ValueError(f"{target.location} already holds data")
    line = col("line")
    deduplicated = (
        lines.filter(line.isNotNull() & ~is_blank(line))
        .groupBy("load_date", "line")
        .agg(F.max(struct(*LINE_KEY)).alias("place"))
        .repartitionByRange("load_date", "place")
        .sortWithinPartitions("load_date", "place")
    )
    file_name = format_string(f"compact-%010d{DATA_SUFFIX}", spark_partition_id())
    # Readers strip a byte-order mark at the start of a file; prepend a blank line to preserve it.
    prefix = when(line.startswith("\ufeff"), "\n").otherwise("")
    chunks = deduplicated.select(
        target.key_in(col("load_date"), file_name).alias("object_key"),
        concat(prefix, line, lit("\n")).alias("content"),
    )
    write_ordered_objects(chunks, target.root)


def read_ordered_lines(zone: RawZone) -> DataFrame:
    """Read a zone's lines with their 1-based ``position`` within each date, in listing order.

    The files are scanned once: counting and numbering each split's lines reuse the same shuffle.
    """
    lines = zone.read_lines(zone.dates()).select(
        "load_date", "object_key", "line_no.*", "line"
    )
    split_keys = ["object_key", "split_start"]
    shuffled = lines.repartition("load_date", *split_keys)
    # Spark would otherwise prune these columns from the count, forcing a second scan.
    for name in ("position", "line"):
        shuffled = shuffled.withColumn(name, prevent_pushdown(col(name)))
    numbered = number_rows(
        shuffled, ["load_date"], split_keys, ["position"], "position"
    )
    return numbered.select("load_date", "position", "line")


def deduplicate_snapshot(
    snapshot: DataFrame, target: DatedTable, lease_check: LeaseCheck | None = None
) -> DataFrame:
    """Write one row per title and date to ``target``, which may be the snapshot table itself.

    Return the deduplicated rows with each key's original row count and distinct version count.
    """
    versions = snapshot.groupBy(*SNAPSHOT_COLUMNS).count()
    deduplicated = materialize(
        daily_rows(versions, n_rows=F.sum("count"), n_versions=count("*"))
    )
    target.overwrite(deduplicated, lease_check)
    return deduplicated
