"""Rollups of distinct title counts, which are non-additive and cannot be summed from the marts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
    when,
    xxhash64,
)

from shelfline.operators import quantiles
from shelfline.operators.calendar import trailing_days_window

TITLE_SKETCHES_SCHEMA = "load_date date, n_rows bigint, sketch binary"

# Drill-down levels, indexed by Spark's grouping id over decade and status.
_LEVELS = ("decade_status", "decade", "status", "all")


def drill_down(snapshot: DataFrame) -> DataFrame:
    """Build a decade/status cube of row counts, distinct titles and median year per load date."""
    year = when(col("year") > 0, col("year"))
    with_decade = snapshot.withColumns({"year": year, "decade": year - year % 10})
    group_cols = ["load_date", "level", "decade", "status"]
    year_counts = quantiles.with_cumulative_counts(
        _cube_counts(with_decade, "year"), group_cols, "year", "count"
    )
    combined = (
        _cube_counts(with_decade, "manga_id")
        .drop("count")
        .unionByName(year_counts, True)
    )
    return combined.groupBy(group_cols).agg(
        F.sum("count").alias("n_rows"),
        count("manga_id").alias("n_titles"),
        quantiles.median("year").alias("median_year"),
    )


def title_sketches(snapshot: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return each load date's row count and HyperLogLog id sketch (about 1% error by default)."""
    return snapshot.groupBy("load_date").agg(
        count("*").alias("n_rows"),
        # Hash the ids first: sketches ignore the empty string, which is a valid id here.
        hll_sketch_agg(xxhash64("manga_id"), precision_bits).alias("sketch"),
    )


def distinct_titles(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct titles using only daily sketches."""
    weekly_sketch = hll_union_agg("sketch").over(trailing_days_window(6))
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.orderBy(unix_date("load_date"))
    )
    return sketches.select(
        "load_date",
        "n_rows",
        hll_sketch_estimate("sketch").alias("titles_day"),
        hll_sketch_estimate(weekly_sketch).alias("titles_7d"),
        hll_sketch_estimate(cumulative_sketch).alias("titles_to_date"),
    )


def _cube_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per load date and value of ``column`` at each drill-down level."""
    levels = [["decade", "status"], ["decade"], ["status"], []]
    grouping_sets = [["load_date", column, *level] for level in levels]
    return df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        lit(list(_LEVELS))[grouping_id().cast("int")].alias("level"),
        count("*").alias("count"),
    )
