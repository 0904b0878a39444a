"""Title-level catalogue tables: dimension, change feed and version history.

Per-title windows run on the daily rows, so each window partition has at most one row per date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    lag,
    lead,
    lit,
    row_number,
    size,
    stack,
    struct,
    when,
)

from shelfline.functions.text import join_matching_names
from shelfline.operators.calendar import load_calendar
from shelfline.operators.versions import current_rows, daily_rows
from shelfline.schemas import SNAPSHOT_VALUES

# A change in these columns starts a new version. A new update time alone does not.
VERSIONED_COLUMNS = ("title", "status", "last_chapter", "year", "tags")


def build_title_dimension(snapshot: DataFrame) -> DataFrame:
    """Return each title's latest record, first-seen and last-seen dates, and load date count."""
    current = current_rows(
        snapshot,
        first_seen=F.min("load_date"),
        n_dates=size(collect_set("load_date")).cast("bigint"),
    )
    last_seen = col("load_date").alias("last_seen")
    return current.select(
        "manga_id", *SNAPSHOT_VALUES, "first_seen", last_seen, "n_dates"
    )


def build_change_feed(snapshot: DataFrame) -> DataFrame:
    """Return the titles added, removed or changed in each load relative to the previous load."""
    load_dates = load_calendar(snapshot)
    window = Window.partitionBy("manga_id").orderBy("load_no")
    load_no = col("load_no")
    row = struct(*SNAPSHOT_VALUES)
    window_columns = {
        "earlier": when(
            lag(load_no).over(window) == load_no - 1, lag(row).over(window)
        ),
        "next_no": coalesce(lead(load_no).over(window), size(load_dates) + 1),
    }
    # Compare each row with the previous load, and emit a removal if it is missing from the next.
    removed_at = when(col("next_no") > load_no + 1, load_no + 1)
    comparisons = stack(lit(2), load_no, "earlier", row, removed_at, row, lit(None))
    before, after = col("before"), col("after")
    change = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    change_flags = {
        name: ~before[name].eqNullSafe(after[name]) for name in SNAPSHOT_VALUES
    }
    return (
        daily_rows(snapshot)
        .withColumn("load_no", array_position(load_dates, col("load_date")).cast("int"))
        .withColumns(window_columns)
        .select("manga_id", comparisons.alias("load_no", "before", "after"))
        .filter((load_no > 1) & ~before.eqNullSafe(after))
        .select(
            element_at(load_dates, load_no).alias("load_date"),
            "manga_id",
            element_at(load_dates, load_no - 1).alias("previous_date"),
            change.alias("change"),
            when(change == "changed", join_matching_names(change_flags)).alias(
                "changed_columns"
            ),
        )
    )


def build_version_history(snapshot: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table: one row per title version, valid in ``[valid_from, valid_to)``."""
    window = Window.partitionBy("manga_id").orderBy("load_date")
    tracked_values = struct(*VERSIONED_COLUMNS)
    is_new_version = ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
    versions = (
        daily_rows(snapshot).withColumn("is_new", is_new_version).filter("is_new")
    )
    return versions.select(
        "manga_id",
        row_number().over(window).alias("version"),
        *VERSIONED_COLUMNS,
        col("load_date").alias("valid_from"),
        lead("load_date").over(window).alias("valid_to"),
    )
