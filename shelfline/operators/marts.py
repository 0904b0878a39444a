"""Aggregations for the three marts. Two roll up from the summary mart, so all share one scan."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def summarize(snapshot: DataFrame, *extra_cols: str) -> DataFrame:
    """Count snapshot rows by load date, year, status and any ``extra_cols``.

    Nulls and year 0 are kept as regular groups.
    """
    grouped = snapshot.groupBy("load_date", "year", "status", *extra_cols)
    return grouped.agg(count("*").alias("count_manga"))


def daily_counts(summary: DataFrame) -> DataFrame:
    """Roll up the summary to snapshot row counts by load date and status."""
    return summary.groupBy("load_date", "status").agg(
        F.sum("count_manga").alias("count_manga")
    )


def avg_year(summary: DataFrame) -> DataFrame:
    """Compute the mean year by load date and status, rounded to two decimal places.

    Null and 0 years are treated as unknown and excluded.
    """
    weight = when(col("year") != 0, col("count_manga"))
    # The decimal quotient has a scale of 18, enough to round correctly even near a tie.
    mean = F.sum(col("year") * weight).cast("decimal(20,0)") / F.sum(weight)
    return summary.groupBy("load_date", "status").agg(
        mean.cast("decimal(10,2)").alias("avg_year")
    )


# Maps each mart name to the transformation that derives it from the summary.
MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "summary": lambda summary: summary,
    "daily_counts": daily_counts,
    "avg_year": avg_year,
}
