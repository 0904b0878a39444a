"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def prevent_pushdown(expr: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse ``expr`` instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, but it cannot
    push one below the explode that produces its input.
    """
    return explode(array(expr))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it."""
    return transform(array(expr), func)[0]
