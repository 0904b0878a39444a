"""Canonical serialization of JSON values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    encode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    to_json,
    transform,
    try_parse_json,
    when,
)

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"


def canonicalize_json(json_text: Column) -> Column:
    """Normalize valid JSON to ASCII, with sorted keys and one space after each separator.

    Number formatting is preserved. For duplicate keys, the last value is kept.
    """
    sorted_json = _unquote_numbers(_sort_keys(_quote_numbers(json_text)))
    next_separator_pattern = rf'\G(?:"{_STRING_BODY_PATTERN}"|[^",:]++)*+[,:]'
    return _escape_non_ascii(regexp_replace(sorted_json, next_separator_pattern, "$0 "))


def _quote_numbers(json_text: Column) -> Column:
    """Encode ``1.50`` as ``"1.50|"`` and ``"a"`` as ``"|a"`` so parsing cannot reformat numbers."""
    return regexp_replace(
        json_text, rf'"({_STRING_BODY_PATTERN})"|(-?\d[\d.eE+-]*+)', '"$2|$1"'
    )


def _unquote_numbers(json_text: Column) -> Column:
    return regexp_replace(
        json_text, rf'(")\|({_STRING_BODY_PATTERN}")|"([^|]++)\|"', "$1$2$3"
    )


def _sort_keys(json_text: Column) -> Column:
    """Recursively sort object keys by code point and remove unnecessary escapes.

    Variants sort keys by UTF-16 code unit, which places non-BMP characters too early. Those
    characters are temporarily prefixed with U+FFFF to correct the order.
    """
    unescaped = to_json(try_parse_json(json_text))
    sorted_json = to_json(
        try_parse_json(regexp_replace(unescaped, _NON_BMP_PATTERN, "\uffff$0"))
    )
    return regexp_replace(sorted_json, rf"\uffff(?={_NON_BMP_PATTERN})", "")


def _escape_non_ascii(json_text: Column) -> Column:
    def escape_token(token: Column) -> Column:
        utf16_hex = lower(F.hex(encode(token, "UTF-16BE")))
        return (
            when(token.startswith("\\u"), lower(token))
            .when(
                F.ascii(token) > ord("~"), regexp_replace(utf16_hex, "....", r"\\u$0")
            )
            .otherwise(token)
        )

    token_pattern = lit(r"\\u....|\\.|[ -~&&[^\\]]++|[^ -~]++")
    tokens = regexp_extract_all(json_text, token_pattern, 0)
    return array_join(transform(tokens, escape_token), "")
