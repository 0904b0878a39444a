"""Upsert a batch into the snapshot, keyed by manga id and load date."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from shelfline.operators.skew import broadcast_if_small, join_skewed
from shelfline.schemas import LINE_KEY, SNAPSHOT_COLUMNS, SNAPSHOT_KEY, SNAPSHOT_VALUES


def get_latest_records(normalized: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate to the last ingested row per key, with the key's row count as ``n_records``.

    The result includes the snapshot columns and any ``extra_cols``.
    """
    latest = normalized.groupBy(*SNAPSHOT_KEY).agg(
        max_by(struct(*SNAPSHOT_VALUES, *extra_cols), struct(*LINE_KEY)).alias(
            "winner"
        ),
        count("*").alias("n_records"),
    )
    return latest.select("manga_id", "winner.*", "load_date", "n_records")


def merge(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``target`` and label each resulting row with its ``action``.

    ``batch`` must have one row per key. A batch row overwrites every matching target row, even with
    nulls or older values, and is inserted if there is no match. Nothing is deleted. This uses a
    left join and an anti join, because a full outer join could not split a skewed key.
    """
    values = struct(*SNAPSHOT_VALUES)
    incoming = col("incoming")
    updates = batch.select(*SNAPSHOT_KEY, values.alias("incoming"))
    action = when(incoming.isNull(), "kept").when(incoming == values, "unchanged")
    existing = join_skewed(target, updates, SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_KEY,
        coalesce(incoming, values).alias("merged"),
        action.otherwise("updated").alias("action"),
    )
    new_rows = batch.join(
        target.select(*SNAPSHOT_KEY).distinct(), list(SNAPSHOT_KEY), "anti"
    )
    inserted = new_rows.select(*SNAPSHOT_COLUMNS, lit("inserted").alias("action"))
    return inserted.unionByName(existing.select(*SNAPSHOT_KEY, "merged.*", "action"))


def find_duplicate_keys(target: DataFrame) -> DataFrame:
    """Return the duplicate keys in ``target``, each with its number of ``extra`` rows."""
    key_counts = target.groupBy(*SNAPSHOT_KEY).agg((count("*") - 1).alias("extra"))
    return key_counts.filter(col("extra") > 0)


def upsert_rows(
    target: DataFrame,
    batch: DataFrame,
    duplicate_keys: DataFrame,
    copies_per_share: int = 100_000,
) -> DataFrame:
    """Return the rows of ``merge`` without ``action``, given ``find_duplicate_keys(target)``.

    The result is the union of the batch, the unmatched target rows, and one more copy of a batch
    row for each duplicate it overwrites. When duplicates are few, only the batch's keys are
    shuffled. Copies of a skewed key are split across tasks in chunks of ``copies_per_share`` before
    they are generated.
    """
    unmatched = join_skewed(target, batch.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "anti")
    remaining = explode(sequence("extra", lit(1), lit(-copies_per_share)))
    chunks = batch.join(
        broadcast_if_small(duplicate_keys), list(SNAPSHOT_KEY)
    ).withColumn("owed", remaining)
    n_partitions = int(target.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_number = explode(sequence(lit(1), least("owed", lit(copies_per_share))))
    copies = chunks.repartition(n_partitions, *SNAPSHOT_KEY, "owed").withColumn(
        "copy", copy_number
    )
    parts = (df.select(*SNAPSHOT_COLUMNS) for df in (batch, unmatched, copies))
    return reduce(DataFrame.union, parts)
