"""Registry of queries by name, built from the public functions in each package's ``queries``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfline.catalogue import queries as catalogue
from shelfline.learning import queries as learning
from shelfline.matching import queries as matching
from shelfline.operators import queries as operators
from shelfline.plans import queries as plans
from shelfline.quality import queries as quality
from shelfline.reports import queries as reports
from shelfline.sources import queries as sources
from shelfline.streaming import queries as streaming

_MODULES = (
    sources,
    operators,
    plans,
    streaming,
    catalogue,
    quality,
    reports,
    matching,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
