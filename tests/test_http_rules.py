"""Tests for charset decoding and Retry-After parsing. All headers and bodies are synthetic."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, count_if, lit, repeat, when

from shelfline.sources.http_rules import asked_wait, decode_body, decode_responses


@pytest.mark.parametrize(
    ("content", "content_type", "expected"),
    [
        (
            "Луна".encode("cp1251"),
            'application/json; Charset="CP1251"',
            ("cp1251", "Луна"),
        ),
        (b"\xe9", "Text/Plain", ("iso-8859-1", "é")),
        (b"\xc3\xa9\xff", "application/json", ("utf-8", "é\ufffd")),
        (b"\xc3\xa9", "application/json; charset=unheard-of", ("utf-8", "é")),
        (b"abc", "application/json; charset=base64", ("utf-8", "abc")),
        ("😀".encode("utf-16"), None, ("utf-16", "😀")),
        ("a".encode("utf-32"), None, ("utf-32", "a")),
        ("é".encode("utf-8-sig"), None, ("utf-8", "é")),
    ],
)
def test_decodes_body_with_detected_charset(content, content_type, expected):
    assert decode_body(content, content_type) == expected


def test_large_bodies_are_decoded_in_size_limited_batches(spark):
    @arrow_udf("bigint")
    def get_batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.repeat(bodies.nbytes, len(bodies))

    text = when(col("id") > 0, concat("id", lit("😀"), repeat(lit("x"), 100_000)))
    ids_df = spark.newSession().range(300, numPartitions=1)
    response_columns = {
        "content": text.cast("binary"),
        "content_type": lit("application/json"),
    }
    decoded_df = decode_responses(ids_df.withColumns(response_columns))
    batch_sizes_df = decoded_df.withColumn("batch_bytes", get_batch_bytes("body"))
    body_matches = col("body").eqNullSafe(text)
    n_matching, max_batch_bytes = batch_sizes_df.agg(
        count_if(body_matches), F.max("batch_bytes")
    ).first()
    assert n_matching == 300
    assert max_batch_bytes < 5_000_000


@pytest.mark.parametrize(
    ("retry_after", "seconds"),
    [
        (" 7 ", 7),
        ("Mon, 04 Mar 2024 13:02:03 GMT", 2.5),
        ("Monday, 04-Mar-24 13:02:03 GMT", 2.5),
        ("Mon, 04 Mar 2024 14:02:03 +0100", 2.5),
        ("Mon, 04 Mar 2024 13:01:00 GMT", 0),
        ("-3", 0),
        ("soon", 0),
        (None, 0),
    ],
)
def test_parses_retry_after_as_seconds_or_http_date(retry_after, seconds):
    now = dt.datetime(2024, 3, 4, 13, 2, 0, 500_000)
    assert asked_wait(retry_after, now).total_seconds() == seconds
