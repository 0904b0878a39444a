"""Strict, type-aware access to JSON text with no fixed schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    decode,
    explode_outer,
    from_json,
    is_variant_null,
    lit,
    regexp_extract_all,
    replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
    xxhash64,
)

from shelfline.session import configure

# Pseudo-type for ``get_variant_value`` that matches only JSON strings.
JSON_STRING_TYPE = "json_string"


@dataclass(frozen=True)
class JsonDocument:
    """A JSON text column paired with the variant column added by ``parse``.

    The variant preserves values and types but sorts object keys, so expressions that depend on
    the original key order must read the text instead.
    """

    text_column: str

    @property
    def parsed_column(self) -> str:
        """The name of the variant column."""
        return f"{self.text_column}_parsed"

    @property
    def text(self) -> Column:
        """The raw JSON text column."""
        return col(self.text_column)

    def parse(self, df: DataFrame) -> DataFrame:
        """Add the parsed variant column to ``df``.

        Spark's parser ignores trailing content after the first value. To detect it, the text is
        parsed as ``[text, checksum]``: the checksum is the second element only if the text is
        exactly one complete JSON value.
        """
        configure(df.sparkSession)
        checksum = xxhash64(self.text).cast("string")
        wrapped_json = concat(lit("["), self.text, lit(","), checksum, lit("]"))
        # The explode stops downstream filters from reparsing the JSON. Project the variant first,
        # or Spark would greatly underestimate the row size and broadcast the DataFrame.
        parsed_df = df.withColumn(
            self.parsed_column, array(try_parse_json(wrapped_json))
        )
        return parsed_df.withColumn(
            self.parsed_column, explode_outer(self.parsed_column)
        )

    def is_valid(self) -> Column:
        """Check whether the text is exactly one standard JSON value."""
        checksum = try_variant_get(self.parsed_column, "$[1]", "bigint")
        return checksum.eqNullSafe(xxhash64(self.text))

    def is_object(self) -> Column:
        """Check whether the text is exactly one JSON object."""
        return self.is_valid() & self.opens_with("{")

    def opens_with(self, bracket: str) -> Column:
        """Check whether the text starts with ``bracket``, ignoring leading whitespace."""
        return self.text.startswith(bracket) | self.text.rlike(rf"\A\s++\{bracket}")

    def get(self, path: str = "", as_type: str = "variant") -> Column:
        """Return the value at a dotted path (the root by default) using ``get_variant_value``."""
        return get_variant_value(
            col(self.parsed_column), f"$[0].{path}" if path else "$[0]", as_type
        )


def get_variant_value(value: Column, path: str, as_type: str) -> Column:
    """Extract ``path`` from a variant as ``as_type``, which may include ``JSON_STRING_TYPE``.

    Values that cannot be cast become null.
    """
    # Any JSON value can be cast to string, but only JSON strings can be cast to binary.
    extracted = try_variant_get(
        value, path, as_type.replace(JSON_STRING_TYPE, "binary")
    )
    return (
        extracted.cast(as_type.replace(JSON_STRING_TYPE, "string"))
        if JSON_STRING_TYPE in as_type
        else extracted
    )


def get_json_text(json_text: Column, path: str) -> Column:
    """Return the object or array at a dotted path as JSON text, preserving key order."""
    for name in path.split("."):
        json_text = from_json(json_text, f"`{name}` string")[name]
    return json_text


def unescape_non_bmp(json_text: Column) -> Column:
    """Decode escaped surrogate pairs, such as emoji, in JSON text serialized by Spark."""
    surrogate_pattern = r"\\uD[89AB]..\\uD[C-F].."

    def unescape_token(token: Column) -> Column:
        character = decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return when(token.rlike(surrogate_pattern), character).otherwise(token)

    tokens = regexp_extract_all(json_text, lit(rf"{surrogate_pattern}|\\.|[^\\]++"), 0)
    unescaped = array_join(transform(tokens, unescape_token), "")
    return when(json_text.contains("\\uD"), unescaped).otherwise(json_text)


def as_string_or_integer(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string or 64-bit integer; otherwise return null."""
    return when(schema_of_variant(value).isin("STRING", "BIGINT"), value.cast("string"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: object, array, string, number, boolean or null."""

    def can_cast_to(data_type: str) -> Column:
        return try_variant_get(value, "$", data_type).isNotNull()

    # Detect objects and arrays by casting, since schema inference would traverse their contents.
    schema = schema_of_variant(value)
    return (
        when(can_cast_to("binary"), "string")
        .when(can_cast_to("struct<>"), "object")
        .when(can_cast_to("array<struct<>>"), "array")
        .when(value.isNull() | is_variant_null(value), "null")
        .when(schema == "BOOLEAN", "boolean")
        .otherwise("number")
    )
