"""Deduplicate the snapshot table, which has no unique key, by title and date or by title alone.

Both use aggregations rather than window functions, so partial aggregation reduces a hot key to one
row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct

from shelfline.functions.text import parse_tag_set
from shelfline.schemas import SNAPSHOT_KEY, SNAPSHOT_VALUES

# Deduplication keeps the maximum row by these columns: the latest, with ties broken by content.
_PRECEDENCE_COLUMNS = (
    "load_date",
    "updated_at",
    "title",
    "status",
    "last_chapter",
    "year",
    "tags",
)


def daily_rows(snapshot: DataFrame, *columns: str, **aggregates: Column) -> DataFrame:
    """Return one row per title and load date, with optional ``aggregates`` over each key's rows.

    Pass the required non-key ``columns`` to prune the others from the scan and shuffle.
    """
    return _latest_rows_per_key(
        snapshot, SNAPSHOT_KEY, columns or SNAPSHOT_VALUES, aggregates
    )


def current_rows(snapshot: DataFrame, *columns: str, **aggregates: Column) -> DataFrame:
    """Like ``daily_rows``, but return only the row from each title's latest load date."""
    return _latest_rows_per_key(
        snapshot, ("manga_id",), columns or SNAPSHOT_VALUES, aggregates
    )


def current_tag_sets(snapshot: DataFrame) -> DataFrame:
    """Return ``manga_id`` and sorted, distinct ``tags`` for each title that currently has tags."""
    tag_sets = current_rows(snapshot).select(
        "manga_id", parse_tag_set(col("tags")).alias("tags")
    )
    return tag_sets.filter(size("tags") > 0)


def _latest_rows_per_key(
    snapshot: DataFrame,
    keys: tuple[str, ...],
    columns: tuple[str, ...],
    aggregates: dict[str, Column],
) -> DataFrame:
    # Columns with lower precedence than every requested column cannot affect the result.
    order_cols = _PRECEDENCE_COLUMNS[: max(map(_PRECEDENCE_COLUMNS.index, columns)) + 1]
    latest_row = F.max(struct(*(name for name in order_cols if name not in keys)))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduplicated = snapshot.groupBy(*keys).agg(latest_row.alias("kept"), *agg_exprs)
    flattened = deduplicated.select(*keys, "kept.*", *aggregates)
    return flattened.select("manga_id", *columns, "load_date", *aggregates)
