"""Parsing and range helpers for the logical dates that each job processes."""

import datetime as dt
import re
from collections.abc import Iterable

DateLike = str | dt.date
Dates = DateLike | Iterable[DateLike]


def parse_date(value: DateLike) -> dt.date:
    """Parse a date object or a strict YYYY-MM-DD string, raising ``ValueError`` if invalid."""
    text = str(value)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a date written as YYYY-MM-DD, got {value!r}")
    return dt.date.fromisoformat(text)


def parse_dates(values: Dates) -> list[dt.date]:
    """Parse one or more dates into a sorted, deduplicated list."""
    if isinstance(values, DateLike):
        values = [values]
    return sorted({parse_date(value) for value in values})


def date_range(start: DateLike, end: DateLike) -> list[dt.date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    first, last = parse_date(start), parse_date(end)
    if last < first:
        raise ValueError(f"the range ends on {last}, before its start on {first}")
    return [
        first + dt.timedelta(days=offset) for offset in range((last - first).days + 1)
    ]


def span(dates: list[dt.date], days_after: int = 0) -> list[dt.date]:
    """Return the contiguous date range covering ``dates``, extended by ``days_after`` days."""
    if not dates:
        return []
    return date_range(min(dates), max(dates) + dt.timedelta(days=days_after))
