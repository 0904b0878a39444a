"""Audits of the landing bucket: when objects arrive, and which of them are copies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    length,
    min_by,
    sha2,
    struct,
)

from shelfline.functions.clock import seconds_between
from shelfline.operators.skew import join_skewed
from shelfline.plans.late_files import is_late
from shelfline.workspace import materialize


def delays(lines: DataFrame) -> DataFrame:
    """Return the object count, late object count and last object's arrival delay per load date.

    An object is late if it missed the daily load. ``hours_to_complete`` is measured from the end
    of the load date and indicates how long a load should wait.
    """
    day_end = date_add("load_date", 1).cast("timestamp_ntz")
    delay_seconds = seconds_between(day_end, F.max("landed_at")).cast("double")
    objects = lines.groupBy("load_date", "object_key").agg(
        F.max("landed_at").alias("landed_at")
    )
    return objects.groupBy("load_date").agg(
        count("*").alias("n_objects"),
        count_if(is_late()).alias("n_late_objects"),
        F.min("landed_at").alias("first_landed_at"),
        (delay_seconds / 3600).alias("hours_to_complete"),
    )


def copies(files: DataFrame) -> DataFrame:
    """Find non-empty objects that are byte-identical to an earlier object (``original_key``).

    A duplicate under another date makes a stale catalogue look current. Objects are compared by
    digest to avoid shuffling their content.
    """
    size = length("content").cast("bigint").alias("size_bytes")
    digest = sha2("content", 256).alias("digest")
    digests = materialize(
        files.filter(size > 0).select("object_key", "modified_at", size, digest)
    )
    earliest_key = min_by("object_key", struct("modified_at", "object_key"))
    originals = digests.groupBy("digest").agg(earliest_key.alias("original_key"))
    return (
        join_skewed(digests, originals, ["digest"])
        .filter(col("object_key") != col("original_key"))
        .select("object_key", "modified_at", "size_bytes", "original_key")
    )
