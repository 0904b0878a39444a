"""Operators for skewed data, where a single hot key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lag,
    last,
    lit,
    octet_length,
    row_number,
    xxhash64,
    zeroifnull,
)

BROADCAST_BYTES = 8 << 20
_FIELD_BYTES = 16


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores. Large scans are left unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides read directly from a shuffle, which a
    lookup that was just aggregated by ``keys`` does not. Adding the hash of the keys as a join key
    forces that shuffle on both sides. A side that turns out to be small is still broadcast.
    """
    key_hash = xxhash64(*keys)
    hashed_df, hashed_lookup = (
        side.withColumn("key_hash", key_hash) for side in (df, lookup)
    )
    return hashed_df.join(hashed_lookup, ["key_hash", *keys], how).drop("key_hash")


def broadcast_if_small(
    df: DataFrame, threshold_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is at most ``threshold_bytes``.

    The estimate scans ``df``, so it should be cheap to read. AQE would also switch to a broadcast
    join, but only after shuffling the other side.
    """
    size_bytes = df.agg(_total_bytes(df.columns)).first()[0]
    return broadcast(df) if size_bytes <= threshold_bytes else df


def filter_by_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``lookup``, which should be cheap to read.

    The key range is pushed down to the scan, and ``df`` is shuffled only if the keys are too large
    to broadcast.
    """
    keys = lookup.select(key)
    min_key, max_key, size = keys.agg(
        F.min(key), F.max(key), _total_bytes([key])
    ).first()
    in_range = df.filter(col(key).between(lit(min_key), lit(max_key)))
    return in_range.join(
        broadcast(keys) if size <= BROADCAST_BYTES else keys, key, "semi"
    )


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    chunk_by: Sequence[str],
    order_by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add column ``name``, a 1-based row number per group ordered by ``chunk_by``, ``order_by``.

    Rows are numbered within their chunk and offset by the row count of the preceding chunks, so a
    task sorts a single chunk rather than a whole group.
    """
    keys = [*group_by, *chunk_by]
    cum_count = F.sum("count").over(Window.partitionBy(*group_by).orderBy(*chunk_by))
    offsets = (
        df.groupBy(keys)
        .count()
        .select(*keys, (cum_count - col("count")).alias("shift"))
    )
    chunk_row_number = row_number().over(Window.partitionBy(keys).orderBy(*order_by))
    numbered = df.withColumn(name, chunk_row_number).join(offsets, keys)
    return numbered.withColumn(name, col("shift") + col(name)).drop("shift")


def with_previous(
    df: DataFrame,
    value_col: str,
    levels: Sequence[Sequence[str]],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a skew-safe lag of ``value_col`` partitioned by the last level's keys.

    ``levels`` lists partition keys from finest to coarsest, each grouping rows that are contiguous
    in ``order_by``. The lag is first computed within the finest groups. Only the first row of each
    group is passed to the next level, carrying the group's last value. ``value_col`` must not
    contain nulls.
    """
    unresolved = df.withColumn("closing", col(value_col))
    resolved_dfs = []
    for keys in levels:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        previous = lag("closing").over(window)
        last_value = last("closing").over(full_window)
        lagged = unresolved.withColumns({"previous": previous, "closing": last_value})
        resolved_dfs.append(lagged.filter(col("previous").isNotNull()))
        unresolved = lagged.filter(col("previous").isNull())
    for resolved in resolved_dfs[:-1]:
        lagged = lagged.unionByName(resolved)
    return lagged.drop("closing")


def _total_bytes(columns: Sequence[str]) -> Column:
    strings = [col(name).cast("string") for name in columns]
    return zeroifnull(
        F.sum(octet_length(concat_ws("", *strings)) + _FIELD_BYTES * len(strings))
    )
