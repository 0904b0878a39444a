"""Column expressions for the snapshot's text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    sort_array,
    split,
    trim,
    when,
)

from shelfline.functions.coercion import cast_if_matches

TAG_SEPARATOR = ", "
# Valid publication statuses expected from the sources.
KNOWN_STATUSES = ("ongoing", "completed", "hiatus", "cancelled")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def fold(text: Column) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return null_if_empty(lower(trim(text)))


def normalize_known_status(status: Column) -> Column:
    """Return the trimmed, lowercased status if it is in ``KNOWN_STATUSES``, otherwise null."""
    normalized = fold(status)
    return when(normalized.isin(*KNOWN_STATUSES), normalized)


def parse_tag_set(tags: Column) -> Column:
    """Split a tag string into distinct tags in code point order; null yields an empty array."""
    split_tags = split(coalesce(tags, lit("")), TAG_SEPARATOR)
    return sort_array(array_distinct(array_remove(split_tags, "")))


def parse_chapter_number(last_chapter: Column) -> Column:
    """Parse a plain number such as ``007`` or ``10.5``; return null for values like ``Ch. 3``."""
    return cast_if_matches(last_chapter, r"\d{1,9}(?:\.\d{1,3})?", "decimal(12,3)")


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
