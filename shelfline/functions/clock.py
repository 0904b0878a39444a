"""Expressions for UTC timestamps stored without a time zone (``timestamp_ntz``).

``timestamp_diff`` and ``date_format`` convert these through the session time zone, so they can be
off by an hour around daylight saving transitions. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import left, lit, translate


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyyMMdd_HHmmss."""
    return translate(left(timestamp.cast("string"), lit(19)), " -:", "_")
