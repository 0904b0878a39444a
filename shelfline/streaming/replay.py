"""Helpers for replaying an archived table through a streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfline.streaming.job import StreamJob


def split_by_time(
    df: DataFrame, time_column: str, deliveries: int = 2
) -> list[DataFrame]:
    """Split ``df`` into equal time intervals. Rows with the same timestamp stay together."""
    time = col(time_column)
    start, end = df.agg(F.min(time), F.max(time)).first()
    if start is None:
        return []
    cutoffs = [
        start + (end - start) * step / deliveries for step in range(1, deliveries)
    ]
    after_cutoff = [
        (time > lit(str(cutoff)).cast("timestamp_ntz")).cast("int")
        for cutoff in cutoffs
    ]
    return [
        df.filter(sum(after_cutoff, lit(0)) == index) for index in range(deliveries)
    ]


def replay(
    job: StreamJob, df: DataFrame, time_column: str, deliveries: int = 2
) -> None:
    """Feed ``df`` to ``job`` in chronological batches, restarting the job between batches."""
    for batch_df in split_by_time(df, time_column, deliveries):
        deliver(job, batch_df)


def deliver(job: StreamJob, df: DataFrame) -> None:
    """Append ``df`` to the job's input folder and process all available data."""
    input_path = f"{job.location}/inbox"
    df.write.parquet(input_path, mode="append")
    job.catch_up(job.spark.readStream.schema(df.schema).parquet(input_path))
