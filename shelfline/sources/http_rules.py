"""HTTP response header handling: charset detection and Retry-After parsing.

The live extract applies these rules per response; the audits apply them to tables of responses.
"""

import codecs
import contextlib
import datetime as dt
import re
from email.utils import parsedate_to_datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from shelfline.session import limit_python_batch_size

_DECLARED_CHARSET = re.compile(r""";\s*charset\s*=\s*["']?([^\s"';]+)""")
# Check UTF-32 first, because its little-endian BOM starts with the UTF-16 one.
_BYTE_ORDER_MARKS = {
    "utf-32": (codecs.BOM_UTF32_LE, codecs.BOM_UTF32_BE),
    "utf-16": (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE),
}


def decode_body(content: bytes, content_type: str | None) -> tuple[str, str]:
    """Decode a response body and return its charset and text.

    A declared charset takes precedence if recognized. Otherwise text types use ISO-8859-1 and JSON
    uses UTF-8; other types use the byte-order mark, defaulting to UTF-8. Undecodable bytes are
    replaced with U+FFFD.
    """
    content_type = (content_type or "").strip().lower()
    if charset_match := _DECLARED_CHARSET.search(content_type):
        with contextlib.suppress(LookupError, ValueError):
            return charset_match[1], _decode_bytes(content, charset_match[1])
    if content_type.startswith("text/"):
        return "iso-8859-1", _decode_bytes(content, "iso-8859-1")
    if content_type.startswith("application/json"):
        return "utf-8", _decode_bytes(content, "utf-8")
    for charset, boms in _BYTE_ORDER_MARKS.items():
        if content.startswith(boms):
            return charset, _decode_bytes(content, charset)
    return "utf-8", _decode_bytes(content, "utf-8-sig")


def asked_wait(retry_after: str | None, now: dt.datetime) -> dt.timedelta:
    """Parse a Retry-After value (seconds or an HTTP date) into a delay from ``now`` (UTC).

    Returns zero if the value is missing, invalid or in the past.
    """
    text = (retry_after or "").strip()
    with contextlib.suppress(ValueError, OverflowError):
        if text.isdecimal():
            return dt.timedelta(seconds=int(text))
        retry_at = dt.datetime(*parsedate_to_datetime(text).utctimetuple()[:6])
        return max(retry_at - now, dt.timedelta())
    return dt.timedelta()


def decode_responses(responses: DataFrame) -> DataFrame:
    """Replace ``content`` and ``content_type`` with ``charset``, ``n_bytes`` and ``body``.

    Bodies are large, so this also caps the session's Python batch size in bytes.
    """
    limit_python_batch_size(responses.sparkSession)
    result_type = pa.struct({"charset": pa.string(), "body": pa.string()})

    # Python strings use up to four bytes per character, so hold only one body as a str at a time.
    def to_utf8(content: pa.Scalar, content_type: pa.Scalar) -> tuple[str, bytes]:
        charset, body = decode_body(content.as_py(), content_type.as_py())
        return charset, body.encode()

    @arrow_udf("charset string, body string")
    def decode(contents: pa.Array, content_types: pa.Array) -> pa.Array:
        pairs = zip(contents, content_types, strict=True)
        return pa.array(
            [to_utf8(c, t) if c.is_valid else None for c, t in pairs], result_type
        )

    result = decode("content", "content_type")
    size = length("content").cast("bigint")
    decoded = responses.withColumns(
        {"charset": result.charset, "n_bytes": size, "body": result.body}
    )
    return decoded.drop("content", "content_type")


def retry_after_seconds(retry_after: Column, now: Column) -> Column:
    """Apply ``asked_wait`` to columns and return the delay as exact decimal seconds."""

    @arrow_udf("string")
    def parse_delays(headers: pa.Array, timestamps: pa.Array) -> pa.Array:
        delays = map(asked_wait, headers.to_pylist(), timestamps.to_pylist())
        return pa.array(
            [f"{delay // dt.timedelta.resolution}e-6" for delay in delays], pa.string()
        )

    return parse_delays(retry_after, now).cast("decimal(21,6)")


def _decode_bytes(content: bytes, charset: str) -> str:
    return content.decode(codecs.lookup(charset).name, errors="replace")
