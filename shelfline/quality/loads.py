"""Data quality checks for the loads stored in the snapshot table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    get,
    lead,
    sequence,
    size,
    sort_array,
    trim,
    when,
)

from shelfline.dates import span
from shelfline.operators.calendar import (
    trailing_days_window,
    load_calendar,
    load_dates,
    filter_by_dates,
)
from shelfline.operators.marts import daily_counts, summarize
from shelfline.schemas import SNAPSHOT_KEY, SNAPSHOT_VALUES
from shelfline.workspace import materialize


def completeness(snapshot: DataFrame) -> DataFrame:
    """Count null, blank and distinct values per load date and column."""
    string_cols = [col(name).cast("string") for name in ("manga_id", *SNAPSHOT_VALUES)]
    unpivoted = snapshot.select("load_date", *string_cols).unpivot(
        "load_date", None, "column_name", "value"
    )
    value = col("value")
    is_blank = (trim(value) == "") | ((col("column_name") == "year") & (value == "0"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    value_counts = unpivoted.groupBy("load_date", "column_name", "value").count()
    return value_counts.groupBy("load_date", "column_name").agg(
        F.sum("count").alias("n_rows"),
        count_rows_where(value.isNull()).alias("n_null"),
        count_rows_where(is_blank).alias("n_blank"),
        count(value).alias("n_distinct"),
    )


def volume_anomalies(
    snapshot: DataFrame,
    baseline_days: int = 7,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Classify each calendar date's row count against the median of the preceding days' loads."""
    loads = snapshot.groupBy("load_date").agg(
        count("*").alias("n_rows"), count_distinct("manga_id").alias("n_ids")
    )
    calendar = loads.select(
        sequence(F.min("load_date"), F.max("load_date")).alias("dates")
    )
    daily_volumes = calendar.select(explode("dates").alias("load_date")).join(
        loads, "load_date", "left"
    )
    recent_counts = sort_array(
        collect_list("n_rows").over(trailing_days_window(baseline_days, 1))
    )
    n_rows = col("n_rows")
    baseline = col("baseline")
    verdict = (
        when(n_rows.isNull(), "missing")
        .when(baseline.isNull(), "unknown")
        .when(n_rows < min_ratio * baseline, "low")
        .when(n_rows > max_ratio * baseline, "high")
        .otherwise("normal")
    )
    classified = daily_volumes.withColumn(
        "baseline", _array_median(recent_counts)
    ).withColumn("verdict", verdict)
    return classified.fillna(0, ["n_rows", "n_ids"])


def find_load_gaps(snapshot: DataFrame) -> DataFrame:
    """Find gaps where a title was missing from one or more loads and then reappeared."""
    load_no = array_position(load_calendar(snapshot), col("load_date")).cast("int")
    title_window = Window.partitionBy("manga_id").orderBy("load_date")
    title_loads = (
        snapshot.select(*SNAPSHOT_KEY).distinct().withColumn("load_no", load_no)
    )
    return title_loads.select(
        "manga_id",
        col("load_date").alias("last_seen"),
        lead("load_date").over(title_window).alias("seen_again"),
        (lead("load_no").over(title_window) - col("load_no") - 1).alias("n_missed"),
    ).filter(col("n_missed") > 0)


def outdated_counts(stored_counts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Reconcile the count mart with the snapshot and return the dates and statuses to rebuild.

    ``reason`` is ``missing``, ``obsolete`` (the snapshot has no such group), ``repeated`` or
    ``wrong_count``. Dates outside the snapshot's date range are skipped, because they hold history
    that a rebuild would erase.
    """
    actual_counts = materialize(daily_counts(summarize(snapshot)))
    stored_in_range = filter_by_dates(stored_counts, span(load_dates(actual_counts)))
    combined = stored_in_range.withColumnRenamed("count_manga", "stored").unionByName(
        actual_counts.withColumnRenamed("count_manga", "actual"),
        allowMissingColumns=True,
    )
    groups = combined.groupBy("load_date", "status").agg(
        count("stored").alias("n_stored_rows"),
        F.sum("stored").alias("stored_count"),
        F.sum("actual").alias("actual_count"),
    )
    reason = (
        when(col("n_stored_rows") == 0, "missing")
        .when(col("actual_count").isNull(), "obsolete")
        .when(col("n_stored_rows") > 1, "repeated")
        .when(col("stored_count") != col("actual_count"), "wrong_count")
    )
    return groups.withColumn("reason", reason).filter(col("reason").isNotNull())


def _array_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    midpoint = (size(sorted_values) - 1) / 2
    lower, upper = (
        get(sorted_values, round_fn(midpoint).cast("int")) for round_fn in (floor, ceil)
    )
    return (lower + upper) / 2
