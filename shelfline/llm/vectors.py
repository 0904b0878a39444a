"""Shared helpers for embedding operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def cogroup_by_cell(
    left: DataFrame,
    right: DataFrame,
    cell_keys: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``cell_keys`` and apply ``compare`` per group. The keys must bound group size."""
    # Fresh attribute ids avoid ambiguous column references when both sides share a source table.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(*cell_keys) for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(compare, schema)
