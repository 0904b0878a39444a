"""Extract records from API response bodies.

The payload is the body's ``data`` field if present, otherwise the body itself. An array yields one
record per element, a null ``data`` field yields none, and any other payload is a single record.
"""

import uuid
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    format_string,
    from_json,
    is_variant_null,
    posexplode,
    regexp_replace,
    struct,
    to_json,
    try_variant_get,
    when,
    zip_with,
)

from shelfline.functions.json_values import (
    JsonDocument,
    as_string_or_integer,
    json_type,
    unescape_non_bmp,
)

# Spark converts all numbers except plain integers to doubles when it reserializes JSON. To preserve
# them, encode them as strings prefixed with a random marker that cannot collide with body content.
_NUMBER_MARKER = f"n{uuid.uuid4().hex}"
_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)


@cache
def record_count(body: JsonDocument) -> Column:
    """Count the records in a valid body without copying them."""
    return coalesce(
        array_size(body.get("data", "array<struct<>>")),
        array_size(body.get(as_type="array<struct<>>")),
        when(is_variant_null(body.get("data")), 0).otherwise(1),
    )


@cache
def page_records(body: JsonDocument) -> Column:
    """Return the records of a valid body as structs of variant ``value`` and JSON ``text``.

    The text is a single line, preserves field order and number formatting, and leaves
    non-ASCII characters unescaped.
    """

    def build_record(value: Column, text: Column) -> Column:
        # Reserialize strings and nulls: reading them as text drops the quotes and the null literal.
        serialized = when(json_type(value).isin("string", "null"), to_json(value))
        json_text = serialized.otherwise(unescape_non_bmp(_strip_number_markers(text)))
        return struct(value.alias("value"), json_text.alias("text"))

    records = zip_with(_record_values(body), _record_texts(body), build_record)
    return when(body.text.isNotNull(), records)


def explode_records(bodies: DataFrame, body: JsonDocument) -> DataFrame:
    """Explode parsed ``bodies`` into one row per record, dropping the body columns.

    Adds the record's 1-based ``position``, its ``json_type``, its ``id`` field as ``record_id``
    and its JSON text as ``record``.
    """
    other_cols = [
        name
        for name in bodies.columns
        if name not in (body.text_column, body.parsed_column)
    ]
    exploded = bodies.select(
        *other_cols, posexplode(page_records(body)).alias("index", "item")
    )
    return exploded.select(
        *other_cols,
        (col("index") + 1).alias("position"),
        json_type(col("item.value")).alias("json_type"),
        as_string_or_integer(try_variant_get("item.value", "$.id", "variant")).alias(
            "record_id"
        ),
        col("item.text").alias("record"),
    )


def _record_values(body: JsonDocument) -> Column:
    data = body.get("data")
    singleton = array(coalesce(data, body.get()))
    return coalesce(
        body.get("data", "array<variant>"),
        body.get(as_type="array<variant>"),
        when(is_variant_null(data), F.slice(singleton, 1, 0)).otherwise(singleton),
    )


def _record_texts(body: JsonDocument) -> Column:
    text = regexp_replace(body.text, _LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    is_data_array = body.get("data", "array<struct<>>").isNotNull()
    as_array = when(body.opens_with("["), text).otherwise(format_string("[%s]", text))
    return (
        when(is_data_array, from_json(text, "data array<string>")["data"])
        .when(is_variant_null(body.get("data")), array())
        .when(
            body.get("data").isNotNull(), array(from_json(text, "data string")["data"])
        )
        .otherwise(from_json(as_array, "array<string>"))
    )


def _strip_number_markers(text: Column) -> Column:
    restored = regexp_replace(text, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1")
    return when(text.contains(_NUMBER_MARKER), restored).otherwise(text)
