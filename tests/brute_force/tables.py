"""In-memory test tables and helpers for projecting and grouping rows."""

from collections import defaultdict
from functools import cached_property

import duckdb
import pyarrow.parquet as pq

from shelfline.plain_sql import build_statement

TABLE_NAMES = (
    "extract_runs",
    "api_responses",
    "raw_files",
    "raw_lines",
    "ods_manga",
    "stale_daily_counts",
)


class Tables:
    """A folder's Parquet tables, each exposed as a list of dicts in an attribute of that name."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for name in TABLE_NAMES:
            table = pq.read_table(f"{folder}/{name}.parquet")
            self._database.register(name, table)
            setattr(self, name, table.to_pylist())

    def sql(self, query_name):
        result = self._database.sql(build_statement(query_name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]

    @cached_property
    def tag_sets(self):
        rows_by_id = group_by(self.sql("current_tags"), "manga_id")
        return {
            key: frozenset(row["tag"] for row in rows)
            for key, rows in rows_by_id.items()
        }


def values(row, *columns):
    return (
        row[columns[0]]
        if len(columns) == 1
        else tuple(row[column] for column in columns)
    )


def pick(row, *columns, **extra_columns):
    return {column: row[column] for column in columns} | extra_columns


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[values(row, *columns)].append(row)
    return groups


def n_distinct(rows, *columns):
    return len(group_by(rows, *columns))
