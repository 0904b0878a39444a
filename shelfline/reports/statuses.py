"""Trends, transitions and forecasts of the catalogue's publication statuses."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    regr_slope,
    sequence,
    struct,
    unix_date,
    weekday,
    when,
)

from shelfline.functions.text import KNOWN_STATUSES, fold, normalize_known_status
from shelfline.operators.calendar import trailing_days_window, load_calendar
from shelfline.operators.versions import daily_rows

OUTLOOK_GROUPS = (*KNOWN_STATUSES, "other")


def forward_filled_counts(snapshot: DataFrame, max_fill_days: int = 6) -> DataFrame:
    """Count titles per calendar day and status, forward-filling across missing and partial loads.

    Each row is carried forward until the title's next row, for at most ``max_fill_days`` days.
    """
    next_date = lead("load_date").over(
        Window.partitionBy("manga_id").orderBy("load_date")
    )
    last_date = array_max(load_calendar(snapshot))
    valid_to = least(
        date_add("load_date", max_fill_days), date_sub(next_date, 1), last_date
    )
    return (
        daily_rows(snapshot, "status")
        .withColumn("until", valid_to)
        .withColumn("as_of_date", explode(sequence("load_date", "until")))
        .groupBy("as_of_date", "status")
        .agg(
            count("*").alias("n_titles"),
            count_if(col("load_date") < col("as_of_date")).alias("n_carried"),
        )
    )


def trend(snapshot: DataFrame) -> DataFrame:
    """Count titles per load date and normalized status.

    Includes each status's share, change since the previous load and 7-day moving average.
    """
    status_group = coalesce(fold(col("status")), lit("unknown")).alias("status_group")
    grouped = daily_rows(snapshot, "status").groupBy("load_date", status_group)
    series = _fill_missing_load_dates(
        grouped.agg(count("*").alias("n_titles")), "status_group", snapshot
    )
    n_titles = col("n_titles")
    prev_count = lag(n_titles).over(
        Window.partitionBy("status_group").orderBy("load_date")
    )
    return series.select(
        "load_date",
        "status_group",
        n_titles,
        (n_titles / F.sum(n_titles).over(Window.partitionBy("load_date"))).alias(
            "share"
        ),
        (n_titles - prev_count).alias("change"),
        avg(n_titles)
        .over(trailing_days_window(6, by=("status_group",)))
        .alias("mean_7d"),
    )


def transitions(snapshot: DataFrame) -> DataFrame:
    """Count weekly transitions between normalized statuses, ignoring blank statuses."""
    prev_status = lag("to_status").over(
        Window.partitionBy("manga_id").orderBy("load_date")
    )
    week_start = date_sub("load_date", weekday("load_date")).alias("week_start")
    return (
        daily_rows(snapshot, "status")
        .withColumn("to_status", fold(col("status")))
        .filter(col("to_status").isNotNull())
        .withColumn("from_status", prev_status)
        .filter(col("from_status") != col("to_status"))
        .groupBy(week_start, "from_status", "to_status")
        .agg(
            count("*").alias("n_transitions"),
            count_distinct("manga_id").alias("n_titles"),
        )
    )


def outlook(snapshot: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Project the daily status distribution over the next ``horizon_days`` with a Markov chain.

    Spark counts the observed daily transitions. The chain has only five states
    (``OUTLOOK_GROUPS``), so it is evaluated on the driver.
    """
    title_window = Window.partitionBy("manga_id").orderBy("load_date")
    seen_next_day = lead("load_date").over(title_window) == date_add("load_date", 1)
    is_latest = col("load_date") == array_max(load_calendar(snapshot))
    transition_counts = (
        daily_rows(snapshot, "status")
        .withColumn(
            "origin", coalesce(normalize_known_status(col("status")), lit("other"))
        )
        .withColumn("target", when(seen_next_day, lead("origin").over(title_window)))
        .groupBy("origin", "target")
        .agg(count("target").alias("n_moves"), count_if(is_latest).alias("n_latest"))
    )
    n_states = len(OUTLOOK_GROUPS)
    state_index = OUTLOOK_GROUPS.index
    count_matrix = np.zeros((n_states, n_states))
    expected_titles = np.zeros((horizon_days + 1, n_states))
    for row in transition_counts.collect():
        expected_titles[0, state_index(row.origin)] += row.n_latest
        if row.target:
            count_matrix[state_index(row.origin), state_index(row.target)] = row.n_moves
    # Treat states with no observed outgoing transitions as absorbing.
    count_matrix += np.diag(count_matrix.sum(axis=1) == 0)
    transition_matrix = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    for day in range(horizon_days):
        expected_titles[day + 1] = expected_titles[day] @ transition_matrix
    projection = {
        "days_ahead": np.arange(horizon_days + 1, dtype=np.int32).repeat(n_states),
        "status_group": OUTLOOK_GROUPS * (horizon_days + 1),
        "expected_titles": expected_titles.ravel(),
    }
    return snapshot.sparkSession.createDataFrame(pa.table(projection))


def forecast(snapshot: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Forecast title counts per status over the next ``horizon_days`` using linear regression."""
    counts = snapshot.groupBy("load_date", "status").agg(
        count_distinct("manga_id").alias("n_titles")
    )
    epoch_day = unix_date("load_date")
    regressions = (
        _fill_missing_load_dates(counts, "status", snapshot)
        .groupBy("status")
        .agg(
            coalesce(regr_slope("n_titles", epoch_day), lit(0.0)).alias("slope"),
            avg("n_titles").alias("mean_titles"),
            avg(epoch_day).alias("mean_day"),
            F.max("load_date").alias("last_date"),
            count("*").alias("n_points"),
        )
    )
    forecast_dates = sequence(
        date_add("last_date", 1), date_add("last_date", horizon_days)
    )
    trend_offset = col("slope") * (unix_date("forecast_date") - col("mean_day"))
    return regressions.withColumn("forecast_date", explode(forecast_dates)).select(
        "status",
        "forecast_date",
        greatest(col("mean_titles") + trend_offset, lit(0.0)).alias("forecast"),
        "n_points",
    )


def _fill_missing_load_dates(
    counts: DataFrame, group_col: str, snapshot: DataFrame
) -> DataFrame:
    """Return each group's ``n_titles`` for every snapshot load date, filling gaps with 0."""
    counts_by_date = map_from_entries(collect_list(struct("load_date", "n_titles")))
    return (
        counts.groupBy(group_col)
        .agg(counts_by_date.alias("by_date"))
        .withColumn("load_date", explode(load_calendar(snapshot)))
        .withColumn("n_titles", coalesce(col("by_date")[col("load_date")], lit(0)))
        .drop("by_date")
    )
