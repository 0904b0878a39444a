"""The load job: normalise raw lines for the given dates and upsert them into the snapshot table."""

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfline.dates import Dates, parse_dates
from shelfline.operators.calendar import filter_by_dates
from shelfline.operators.merge import (
    get_latest_records,
    merge,
    find_duplicate_keys,
    upsert_rows,
)
from shelfline.operators.records import normalize
from shelfline.sources.dated_table import DatedTable, LeaseCheck
from shelfline.sources.raw_zone import RawZone
from shelfline.sources.warehouse import Warehouse
from shelfline.workspace import materialize, persisted, staged

logger = logging.getLogger(__name__)

# Returns the raw lines for the given dates: ``RawZone.read_lines`` or ``archive_source(lines)``.
LineSource = Callable[[list[dt.date]], DataFrame]


class EmptyBatchError(RuntimeError):
    """Raised when a load has no records to write."""


@dataclass(frozen=True)
class LoadReport:
    """Record counts per requested date. Dates without records are ``refused`` and left unchanged.

    After an audited load, ``actions`` holds the loaded dates' rows, each with its merge action.
    """

    n_records: dict[dt.date, int]
    actions: DataFrame | None = None

    @property
    def loaded(self) -> list[dt.date]:
        return [date for date, count in self.n_records.items() if count]

    @property
    def refused(self) -> list[dt.date]:
        return [date for date, count in self.n_records.items() if not count]

    def require_records(self) -> "LoadReport":
        """Raise ``EmptyBatchError`` unless at least one date was loaded."""
        if not self.loaded:
            raise EmptyBatchError(
                f"no records to load for {[str(date) for date in self.refused]}"
            )
        return self


def archive_source(lines: DataFrame) -> LineSource:
    """Wrap a DataFrame of raw lines as a ``LineSource``."""
    return lambda dates: filter_by_dates(lines, dates)


def load_landed(warehouse: Warehouse, zone: RawZone, dates: Dates) -> LoadReport:
    """Load ``dates`` from the raw zone, which first checks that each date has landed."""
    return load(warehouse, zone.read_lines, dates)


def load(
    warehouse: Warehouse, source: LineSource, dates: Dates, audit: bool = False
) -> LoadReport:
    """Upsert all records for ``dates`` in a single pass, regardless of the number of dates.

    Each date is read in full, and only after the write lease is acquired, so repeated or
    concurrent loads produce the same table.
    """
    dates = parse_dates(dates)
    return upsert(
        warehouse, lambda: get_latest_records(normalize(source(dates))), dates, audit
    )


def upsert(
    warehouse: Warehouse,
    build_batch: Callable[[], DataFrame],
    dates: Dates,
    audit: bool = False,
) -> LoadReport:
    """Acquire the write lease for ``dates``, then call ``build_batch`` and merge its rows.

    The batch must have one row per key. It is staged for the count and the merge, and released
    afterwards. Only partitions with records are rewritten. Purged titles are excluded.
    """
    dates = parse_dates(dates)
    snapshot = warehouse.snapshot
    with (
        warehouse.writing(dates, snapshot) as lease_check,
        staged(warehouse.without_purged(build_batch())) as batch,
    ):
        counts_by_date = dict(batch.groupBy("load_date").sum("n_records").collect())
        n_records = {date: counts_by_date.get(date, 0) for date in dates}
        for date, count in n_records.items():
            if count:
                logger.info("%s: loading %d records", date, count)
            else:
                logger.warning("%s: refused, there are no records", date)
        if not counts_by_date:
            return LoadReport(n_records)
        if not audit:
            _upsert_batch(snapshot, batch, list(counts_by_date), lease_check)
            return LoadReport(n_records)
        merged = materialize(merge(snapshot.read(counts_by_date), batch))
        snapshot.overwrite(merged, lease_check)
        return LoadReport(n_records, merged)


def _upsert_batch(
    snapshot: DatedTable,
    batch: DataFrame,
    dates: list[dt.date],
    lease_check: LeaseCheck,
) -> None:
    """Upsert a batch without auditing. Skip the merge if none of its partitions exist yet."""
    if set(dates).isdisjoint(snapshot.dates()):
        snapshot.overwrite(batch, lease_check)
        return
    existing = snapshot.read(dates)
    with persisted(find_duplicate_keys(existing)) as duplicate_keys:
        snapshot.overwrite(upsert_rows(existing, batch, duplicate_keys), lease_check)
