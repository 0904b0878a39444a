"""Shared lifecycle, sink and deduplication logic for streaming jobs.

These jobs accept arbitrarily late data, so they use no watermark and their state grows with the
number of distinct keys. State is therefore stored off-heap in RocksDB.
"""

import abc
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfline.paths import child_folders
from shelfline.session import configure_streaming
from shelfline.workspace import job_scope, empty_dataframe


class StreamJob(abc.ABC):
    """Base class for a streaming job that stores its checkpoint and output under ``location``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location

    def plan(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abc.abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``plan`` output. A batch may be retried after a restart."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval``; if unset, process available data and stop."""
        configure_streaming(self.spark)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.plan(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with job_scope():
                self.store(batch_df, batch_id)

        return writer.foreachBatch(process_batch).start(
            checkpointLocation=f"{self.location}/progress"
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process the data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    def table(self, name: str, schema: str) -> "BatchTable":
        """One of the job's stored tables."""
        return BatchTable(self.spark, f"{self.location}/{name}", schema)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by batch ID, so a retried batch overwrites its own rows."""

    spark: SparkSession
    location: str
    schema: str

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the partition for ``batch_id``. The rows become visible atomically."""
        batch_df = df.to(StructType.fromDDL(self.schema)).withColumn(
            "batch", lit(batch_id)
        )
        writer = batch_df.write.partitionBy("batch").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.location, mode="overwrite")

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if ``batch_id`` is None."""
        return self._batches(
            lit(True) if batch_id is None else col("batch") == batch_id
        )

    def before(self, batch_id: int) -> DataFrame:
        """Read the batches before ``batch_id``. The result is stable across retries."""
        return self._batches(col("batch") < batch_id)

    def _batches(self, predicate: Column) -> DataFrame:
        if not child_folders(self.location):
            return empty_dataframe(self.spark, self.schema)
        df = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(
            self.location
        )
        return df.filter(predicate).drop("batch")


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in the batch where it first appears.

    Requires update mode. Unlike a streaming ``dropDuplicates``, an aggregation combines duplicates
    before the shuffle, so a heavily duplicated row does not cause task skew.
    """
    batch_time = col("batch_time")
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
