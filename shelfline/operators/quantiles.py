"""Exact quantiles computed from a histogram, to avoid collecting a group's rows in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Prepare a histogram, with one row per group and value, for the quantile aggregates below.

    Adds ``n_values``, the group's count of non-null values, and ``last_place``, the cumulative
    count up to and including the row's value.
    """
    non_null_count = when(col(value_col).isNotNull(), col(count_col))
    group_window = Window.partitionBy(*group_cols)
    return histogram.withColumns(
        {
            "n_values": F.sum(non_null_count).over(group_window),
            "last_place": F.sum(non_null_count).over(group_window.orderBy(value_col)),
        }
    )


def nearest_rank(value_col: str, percentile: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile.

    This is the smallest value greater than or equal to at least ``percentile`` % of the values.
    """
    meets_percentile = 100 * col("last_place") >= percentile * col("n_values")
    return F.min(when(meets_percentile, col(value_col)))


def median(value_col: str) -> Column:
    """Return an aggregate expression for the median, averaging the middle two for even counts."""
    upper_median = F.min(when(2 * col("last_place") > col("n_values"), col(value_col)))
    return (nearest_rank(value_col, 50).cast("double") + upper_median) / 2
