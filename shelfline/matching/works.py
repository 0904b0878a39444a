"""Consolidate entries from both sources into one catalogue row per work."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from shelfline.functions import fields
from shelfline.matching.duplicates import link_aliases
from shelfline.operators.records import RECORD, normalize
from shelfline.operators.skew import join_skewed
from shelfline.schemas import LINE_KEY
from shelfline.workspace import job_scope, materialize, save

# For each consolidated field, the value that is treated as missing in addition to null.
_EMPTY_VALUES = {"title": "", "status": "", "last_chapter": "", "year": 0, "tags": ""}


def consolidate(lines: DataFrame, location: str) -> DataFrame:
    """Write new ``works`` and ``work_aliases`` tables under ``location`` and return ``works``.

    Ids that co-occur in a record belong to one work, identified by its smallest id. Each field
    takes its latest non-empty value, so values missing from one entry are filled from another.
    Records without an id are dropped.
    """

    def get_latest_non_empty(col_name: str) -> Column:
        sort_key = when(
            col(col_name) != _EMPTY_VALUES[col_name], struct("load_date", *LINE_KEY)
        )
        return max_by(col_name, sort_key).alias(col_name)

    with job_scope():
        records = materialize(normalize(lines, aliases=fields.extract_aliases(RECORD)))
        aliases = link_aliases(records).select(
            "alias", col("canonical_id").alias("work_id")
        )
        aliases = save(aliases, f"{location}/work_aliases")
        joined = join_skewed(
            records.withColumn("alias", get("aliases", 0)), aliases, ["alias"]
        )
        works = joined.groupBy("work_id").agg(
            *map(get_latest_non_empty, _EMPTY_VALUES),
            F.max("updated_at").alias("updated_at"),
            F.min("load_date").alias("first_seen"),
            F.max("load_date").alias("last_seen"),
            count_distinct(nullif("manga_id", lit(""))).alias("n_ids"),
            count("*").alias("n_records"),
        )
        return save(works, f"{location}/works")
