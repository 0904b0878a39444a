"""Multi-step pipelines: the daily run, its resumable variant and the backfill."""

import datetime as dt
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame

from shelfline.dates import DateLike, Dates, date_range, parse_dates
from shelfline.operators.marts import MARTS
from shelfline.paths import read_text_file, write_note
from shelfline.plans.extract import extract
from shelfline.plans.load import LineSource, LoadReport, load, load_landed
from shelfline.plans.refresh import refresh
from shelfline.sources.paged_api import Api
from shelfline.sources.raw_zone import RawZone
from shelfline.sources.warehouse import Warehouse


class DailyReport(NamedTuple):
    """The outcome of each extract and the record count for each date."""

    extracts: DataFrame
    load: LoadReport


def run_daily(
    warehouse: Warehouse, zone: RawZone, api: Api, dates: Dates
) -> DailyReport:
    """Extract and load the given logical dates, then refresh the marts for those with records."""
    dates = parse_dates(dates)
    warehouse.ensure_tables()
    extracts = extract(zone, api, dates)
    report = load_landed(warehouse, zone, dates)
    refresh(warehouse, report.loaded)
    return DailyReport(extracts, report)


def backfill(
    warehouse: Warehouse, source: LineSource, start: DateLike, end: DateLike
) -> LoadReport:
    """Reprocess a date range from previously landed raw lines.

    The API is not called again because it only serves the current catalogue. The marts are rebuilt
    for the whole range, including dates that have snapshot rows but no raw records.
    """
    dates = date_range(start, end)
    report = load(warehouse, source, dates)
    refresh(warehouse, dates)
    return report


def load_resumably(
    warehouse: Warehouse, source: LineSource, dates: Dates, run_name: str
) -> list[str]:
    """Load ``dates`` and build their marts with checkpoints. Return the steps this call executed.

    Each completed step writes a checkpoint under ``run_name``. Restarting with the same name skips
    completed steps, retries the interrupted one and runs the rest. Steps are idempotent, so a
    failure between a step and its checkpoint is safe. If no date has records, the load is treated
    as failed so that a retry reads the source again.
    """
    dates = parse_dates(dates)
    checkpoints = _StepCheckpoints(
        f"{warehouse.root}/_progress/run={quote(run_name, safe='')}"
    )
    if checkpoints.dates_of("start") not in (None, dates):
        raise ValueError(f"the run {run_name!r} was started for other dates")
    checkpoints.finish("start", dates)
    executed_steps = []
    if checkpoints.dates_of("snapshot") is None:
        checkpoints.finish(
            "snapshot", load(warehouse, source, dates).require_records().loaded
        )
        executed_steps.append("snapshot")
    loaded_dates = checkpoints.dates_of("snapshot")
    for mart in MARTS:
        if checkpoints.dates_of(mart) is None:
            refresh(warehouse, loaded_dates, [mart])
            checkpoints.finish(mart, loaded_dates)
            executed_steps.append(mart)
    return executed_steps


class _StepCheckpoints:
    """Stores one checkpoint file per completed step, listing the dates that the step wrote."""

    def __init__(self, location: str) -> None:
        self._location = location

    def dates_of(self, step: str) -> list[dt.date] | None:
        checkpoint = read_text_file(f"{self._location}/{step}")
        return None if checkpoint is None else parse_dates(checkpoint.split())

    def finish(self, step: str, dates: Dates) -> None:
        write_note(f"{self._location}/{step}", "\n".join(map(str, dates)))
