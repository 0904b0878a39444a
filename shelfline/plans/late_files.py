"""Handle late-arriving data by reloading dates whose raw files landed after the daily load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval

from shelfline.operators.calendar import load_dates
from shelfline.plans.load import archive_source, load
from shelfline.plans.refresh import refresh
from shelfline.sources.warehouse import Warehouse

# Measured from the start of the load date. Each date is loaded during the following day.
LOAD_DEADLINE_HOURS = 48


def is_late(deadline_hours: int = LOAD_DEADLINE_HOURS) -> Column:
    """Return a predicate for raw lines that missed their date's daily load deadline."""
    day_start = col("load_date").cast("timestamp_ntz")
    return col("landed_at") >= day_start + make_dt_interval(hours=lit(deadline_hours))


def reload_late(
    warehouse: Warehouse, lines: DataFrame, deadline_hours: int = LOAD_DEADLINE_HOURS
) -> DataFrame:
    """Reload dates with late lines, refresh their marts and return change counts per date."""
    late_by_date = lines.filter(is_late(deadline_hours)).groupBy("load_date")
    late_counts = late_by_date.agg(count("*").alias("n_late_lines"))
    report = load(warehouse, archive_source(lines), load_dates(late_counts), audit=True)
    refresh(warehouse, report.loaded)

    actions = warehouse.snapshot.read(report.refused).withColumn("action", lit("kept"))
    if report.loaded:
        actions = actions.unionByName(report.actions)
    change_counts = actions.groupBy("load_date").agg(
        count_if(col("action") != "inserted").alias("rows_before"),
        count("*").alias("rows_after"),
        count_if(col("action") == "updated").alias("n_changed"),
    )
    return late_counts.join(change_counts, "load_date", "left").fillna(0)
