"""Live and replayed DataFrame sources for an offset-paginated API of unknown length."""

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline import schemas
from shelfline.dates import Dates, parse_dates
from shelfline.operators.calendar import filter_by_dates
from shelfline.operators.skew import filter_by_keys
from shelfline.sources import paging
from shelfline.sources.live_api import Fetcher
from shelfline.sources.paging import ExtractError


def require_no_failures(outcomes: DataFrame) -> None:
    """Raise ``ExtractError`` if any run failed, reporting that run's last error."""
    if run := outcomes.filter(col("error").isNotNull()).first():
        raise ExtractError(
            f"run {run.run_id} failed at offset {run.last_offset}: {run.error}"
        )


@dataclass(frozen=True)
class PagedApi:
    """A live catalogue API with a primary endpoint, a fallback, or both."""

    primary_url: str | None = None
    fallback_url: str | None = None
    page_size: int = 100
    policy: paging.RetryPolicy = paging.DEFAULT_POLICY
    fetcher: Fetcher = field(default_factory=Fetcher)

    def __post_init__(self) -> None:
        if not (self.primary_url or self.fallback_url):
            raise ValueError("a primary or a fallback endpoint is needed")
        if self.page_size < 1:
            raise ValueError("page_size must be at least 1")

    def fetch(self, spark: SparkSession, dates: Dates) -> tuple[DataFrame, DataFrame]:
        """Eagerly execute one run per logical date, and return the runs and their request log."""
        started_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        settings = (started_at, self.page_size, self.primary_url, self.fallback_url)
        ids_and_dates = enumerate(parse_dates(dates), start=time.time_ns())
        runs = spark.createDataFrame(
            [(*run, *settings) for run in ids_and_dates], schemas.RUNS
        )
        return runs, self.fetcher.fetch(runs, self.policy)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full catalogue, one row per record. Raises ``ExtractError`` if a page fails."""
        run, log = self.fetch(spark, dt.date.today())
        require_no_failures(
            paging.resolve_run_outcomes(
                run, paging.resolve_pages(run, log, self.policy)
            )
        )
        return paging.scan_records(run, log, self.policy).drop("run_id")


@dataclass(frozen=True)
class RecordedApi:
    """Replays recorded runs and their request log instead of calling live endpoints."""

    runs: DataFrame
    log: DataFrame
    policy: paging.RetryPolicy = paging.DEFAULT_POLICY

    def fetch(self, spark: SparkSession, dates: Dates) -> tuple[DataFrame, DataFrame]:
        """Return the recorded runs for the given logical dates and their request log entries."""
        runs = filter_by_dates(self.runs, dates)
        return runs, filter_by_keys(self.log, runs, "run_id")


Api = PagedApi | RecordedApi
