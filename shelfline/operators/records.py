"""Parse raw lines into typed snapshot rows. Each line is parsed once, in batch and streaming."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, when

from shelfline.functions import fields
from shelfline.functions.coercion import coerce_timestamp, coerce_year
from shelfline.functions.evaluation import prevent_pushdown
from shelfline.functions.json_values import JsonDocument
from shelfline.schemas import LINE_KEY, SNAPSHOT_COLUMNS

# A raw line's JSON document. Pass it to the field extractors on rows from ``parse_records``.
RECORD = JsonDocument("line")

REJECTED_VERDICTS = ("malformed", "not_object")


def is_blank(line: Column) -> Column:
    """Check whether a line has only spaces and tabs. Null (undecodable) lines are not blank."""
    return line.isNotNull() & line.rlike(r"\A[ \t]*+\z")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parse outcome as ``verdict``, and a record's field count as ``n_members``."""
    verdict = (
        when(RECORD.is_object(), "record")
        .when(RECORD.is_valid(), "not_object")
        .when(is_blank(RECORD.text), "blank")
        .otherwise("malformed")
    )
    n_members = when(
        RECORD.is_object(), size(RECORD.get(as_type="map<string,struct<>>"))
    )
    classified = RECORD.parse(lines).withColumns(
        {"verdict": verdict, "n_members": n_members}
    )
    return classified.drop(RECORD.parsed_column)


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their line key, load date, text and rejection reason."""
    rejected = classified.filter(col("verdict").isin(*REJECTED_VERDICTS))
    return rejected.select(
        *LINE_KEY, "load_date", "line", col("verdict").alias("reason")
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """Count source objects and total, blank, record and rejected lines per load date."""
    verdict = col("verdict")
    count_exprs = {
        "n_lines": count("*"),
        "n_blank": count_if(verdict == "blank"),
        "n_records": count_if(verdict == "record"),
        "n_rejected": count_if(verdict.isin(*REJECTED_VERDICTS)),
    }
    per_object = classify_lines(lines).groupBy("load_date", "object_key")
    per_date = (
        per_object.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy("load_date")
        .agg(
            count("*").alias("n_objects"),
            *(F.sum(name).alias(name) for name in count_exprs)
        )
    )
    return per_date.withColumn("loadable", col("n_records") > 0)


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep those that contain exactly one JSON object."""
    return RECORD.parse(lines).filter(RECORD.is_object())


def parse_records_with_id(lines: DataFrame) -> DataFrame:
    """Return the parsed records that have a source-provided id, with that id as ``manga_id``."""
    with_id = parse_records(lines).withColumn(
        "manga_id", prevent_pushdown(fields.declared_id(RECORD))
    )
    return with_id.filter(col("manga_id").isNotNull())


def normalize(lines: DataFrame, **extra_cols: Column) -> DataFrame:
    """Convert each record to a snapshot row with its line key and any ``extra_cols``.

    Duplicates are not removed.
    """
    extracted = parse_records(lines).withColumns(
        {
            "manga_id": fields.manga_id(RECORD),
            "title": fields.title(RECORD),
            "status": fields.status(RECORD),
            "last_chapter": fields.last_chapter(RECORD),
            "year_text": fields.year_text(RECORD),
            "tags": fields.join_tag_names(fields.tag_names(RECORD)),
            "updated_text": fields.updated_text(RECORD),
            **extra_cols,
        }
    )
    return extracted.withColumns(_typed_columns()).select(
        *LINE_KEY, *SNAPSHOT_COLUMNS, *extra_cols
    )


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        "year": coerce_year(col("year_text")),
        "updated_at": coerce_timestamp(col("updated_text")),
    }
