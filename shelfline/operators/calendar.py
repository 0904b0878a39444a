"""Helpers for daily time series, whose length depends on the date range, not the data volume."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array_remove, col, lit, split, unix_date

from shelfline.dates import Dates, parse_dates


def filter_by_dates(df: DataFrame, dates: Dates) -> DataFrame:
    """Filter to the given load dates. The predicate is pushed down to the scan."""
    return df.filter(col("load_date").isin([str(date) for date in parse_dates(dates)]))


def load_dates(df: DataFrame) -> list[dt.date]:
    """Collect the distinct load dates of ``df`` in ascending order."""
    return sorted(row.load_date for row in df.select("load_date").distinct().collect())


def load_calendar(df: DataFrame) -> Column:
    """Return ``load_dates`` as a constant array column."""
    dates_csv = lit(",".join(map(str, load_dates(df))))
    return array_remove(split(dates_csv, ","), "").cast("array<date>")


def trailing_days_window(
    max_days: int, min_days: int = 0, by: tuple[str, ...] = ()
) -> WindowSpec:
    """Return a window covering ``min_days`` to ``max_days`` before each row's ``load_date``."""
    return (
        Window.partitionBy(*by)
        .orderBy(unix_date("load_date"))
        .rangeBetween(-max_days, -min_days)
    )
