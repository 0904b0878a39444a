"""Title activity reports: chapter release rate, dormant titles and data freshness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    lag,
    max_by,
    min_by,
    percentile_approx,
)

from shelfline.functions.clock import seconds_between
from shelfline.functions.text import parse_chapter_number, fold
from shelfline.operators.versions import current_rows
from shelfline.schemas import SNAPSHOT_KEY

# Record age quantiles to report, keyed by output column name.
AGE_QUANTILES = {"age_p50": 0.5, "age_p90": 0.9, "age_p99": 0.99}


def chapter_pace(snapshot: DataFrame) -> DataFrame:
    """Compute chapter growth for titles that have a numeric chapter on at least two dates."""
    chapter = col("chapter")
    delta = chapter - lag(chapter).over(
        Window.partitionBy("manga_id").orderBy("load_date")
    )
    chapters_gained = max_by(chapter, "load_date") - min_by(chapter, "load_date")
    per_title = (
        snapshot.groupBy(*SNAPSHOT_KEY)
        .agg(F.max(parse_chapter_number(col("last_chapter"))).alias("chapter"))
        .filter(chapter.isNotNull())
        .withColumn("step", delta)
        .groupBy("manga_id")
        .agg(
            F.min("load_date").alias("first_date"),
            F.max("load_date").alias("last_date"),
            chapters_gained.alias("gained"),
            count_if(col("step") > 0).alias("n_rises"),
            count_if(col("step") < 0).alias("n_drops"),
        )
    )
    elapsed_days = datediff("last_date", "first_date")
    per_week = (col("gained").cast("double") * 7 / elapsed_days).alias("per_week")
    return per_title.filter(elapsed_days > 0).select(
        "manga_id", "first_date", "last_date", "gained", per_week, "n_rises", "n_drops"
    )


def dormant_titles(snapshot: DataFrame, min_idle_days: int = 180) -> DataFrame:
    """Find ongoing titles with no source update for at least ``min_idle_days``.

    Uses the latest update across all of a title's rows, so a stale record cannot make it look idle.
    """
    current = current_rows(snapshot, "title", "status", last_update=F.max("updated_at"))
    idle_days = datediff("load_date", col("last_update").cast("date"))
    dormant = current.filter(
        (fold(col("status")) == "ongoing") & (idle_days >= min_idle_days)
    )
    return dormant.select(
        "manga_id",
        "title",
        col("load_date").alias("last_seen"),
        "last_update",
        idle_days.alias("idle_days"),
    )


def update_age(snapshot: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quantiles of end-of-day record age, in seconds, per load date and status."""
    day_end = date_add("load_date", 1).cast("timestamp_ntz")
    age = floor(seconds_between(col("updated_at"), day_end)).cast("bigint")
    estimates = percentile_approx(
        age, list(AGE_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        snapshot.filter(col("updated_at").isNotNull())
        .groupBy("load_date", "status")
        .agg(
            count("*").alias("n_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(AGE_QUANTILES)),
        )
    )
