"""A hash-based train/test split that is reproducible across runs and tools."""

from pyspark.sql import Column
from pyspark.sql.functions import md5, when


def is_held_out(key: Column) -> Column:
    """Return true for the 25% of keys whose MD5 hex digest starts with 0 to 3."""
    return md5(key) < "4"


def assign_split(label: Column, key: Column) -> Column:
    """Return ``unlabelled`` for a null label, else ``test`` for a held-out key, else ``train``."""
    return (
        when(label.isNull(), "unlabelled")
        .when(is_held_out(key), "test")
        .otherwise("train")
    )
