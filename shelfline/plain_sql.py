"""Reference implementations of the queries in DuckDB SQL, over a data directory's tables.

The statements live in each package's ``sql`` directory. They favour clarity over scalability, and
the tests check the Spark queries against them.
"""

from pathlib import Path

# Shared CTEs available to every statement, in dependency order.
_SHARED_SQL_FRAGMENTS = (
    "daily_rows",
    "daily_statuses",
    "current_rows",
    "current_tags",
    "snapshot_calendar",
    "raw_objects",
    "mart_summary",
    "mart_daily_counts",
    "mart_avg_year",
)


def build_statement(name: str) -> str:
    """Build a self-contained statement from the file ``name``.sql and the shared CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql_file(cte)})" for cte in _SHARED_SQL_FRAGMENTS
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql_file(name)})"


def _read_sql_file(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
