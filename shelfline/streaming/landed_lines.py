"""Streaming jobs that process raw lines as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, left, lit, max_by, struct

from shelfline import schemas
from shelfline.functions import fields
from shelfline.functions.text import fold
from shelfline.operators.records import (
    RECORD,
    classify_lines,
    parse_records_with_id,
    normalize,
    get_rejected_lines,
)
from shelfline.operators.skew import filter_by_keys, with_previous
from shelfline.schemas import LINE_KEY, SNAPSHOT_VALUES
from shelfline.streaming.job import BatchTable, StreamJob, deduplicate_stream
from shelfline.workspace import materialize, persisted


class RecordVersions(StreamJob):
    """Stores the deduplicated versions of each title and quarantines invalid lines."""

    @property
    def versions(self) -> BatchTable:
        """All distinct record versions seen so far."""
        return self.table("versions", schemas.VERSION)

    @property
    def quarantine(self) -> BatchTable:
        """Malformed and non-object lines, with their source position and rejection reason."""
        return self.table("quarantine", schemas.QUARANTINE)

    def plan(self, stream: DataFrame) -> DataFrame:
        new_versions = deduplicate_stream(
            normalize(stream), ["manga_id", *SNAPSHOT_VALUES]
        )
        return new_versions.unionByName(
            get_rejected_lines(classify_lines(stream)), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            self.versions.put(batch_df.filter(col("reason").isNull()), batch_id)
            self.quarantine.put(batch_df.filter(col("reason").isNotNull()), batch_id)


class _StatusTracker(StreamJob):
    """Base class for jobs that need each title's status prior to the current batch.

    Each batch looks up only the titles it contains and logs only those whose status changed.
    """

    @property
    def status_log(self) -> BatchTable:
        """Changelog of new titles and status changes per batch."""
        return self.table(
            "status_log", "manga_id string, status string, batch_id bigint"
        )

    def statuses_before(self, titles: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest ``status`` before ``batch_id`` for previously seen ``titles``."""
        history = filter_by_keys(self.status_log.before(batch_id), titles, "manga_id")
        latest_status = max_by("status", "batch_id").alias("status")
        return materialize(history.groupBy("manga_id").agg(latest_status))

    def log_changes(
        self, previous_df: DataFrame, current_df: DataFrame, batch_id: int
    ) -> None:
        changes = current_df.exceptAll(previous_df).withColumn(
            "batch_id", lit(batch_id)
        )
        self.status_log.put(changes, batch_id)


class StatusCounts(_StatusTracker):
    """Maintains title counts by latest status. Late data never overrides a newer load date.

    Spark's state store tracks each title's latest line, and the query emits the titles in each
    batch. Each of them decrements the count for its old status and increments that of its new one.
    """

    @property
    def counts(self) -> BatchTable:
        """The counts as of the latest batch."""
        return self.table("counts", "status string, n_titles bigint")

    def plan(self, stream: DataFrame) -> DataFrame:
        latest_status = max_by(fields.status(RECORD), struct("load_date", *LINE_KEY))
        return (
            parse_records_with_id(stream)
            .groupBy("manga_id")
            .agg(latest_status.alias("status"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Double-buffer the counts across two partitions so a retried batch reads unchanged input.
        running_counts = self.table("carried_counts", self.counts.schema)
        current_df = materialize(batch_df)
        previous_df = self.statuses_before(current_df, batch_id)
        deltas = current_df.select("status", lit(1)).union(
            previous_df.select("status", lit(-1))
        )
        counts = running_counts.read(batch_id % 2).union(deltas).groupBy("status")
        counts = counts.agg(F.sum("n_titles").alias("n_titles")).filter(
            col("n_titles") > 0
        )
        running_counts.put(counts, (batch_id + 1) % 2)
        self.log_changes(previous_df, current_df, batch_id)
        self.counts.put(running_counts.read((batch_id + 1) % 2), batch_id=0)


class StatusChanges(_StatusTracker):
    """Appends an alert whenever a line changes a title's status. Input must be in landing order.

    A per-key stateful function would send all lines for a hot key to a single task. To avoid that
    skew, each batch's lines are compared in chunks.
    """

    output_mode = "append"
    lines_per_piece = 100_000

    @property
    def alerts(self) -> BatchTable:
        """One row per line that changed a status."""
        return self.table(
            "alerts",
            "object_key string, line_no bigint, manga_id string, landed_at timestamp_ntz, "
            "old_status string, new_status string",
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        status = fold(fields.status(RECORD)).alias("new_status")
        statuses = parse_records_with_id(stream).select(
            "manga_id", "landed_at", *LINE_KEY, status
        )
        return statuses.filter(col("new_status").isNotNull())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize(batch_df)
        order_by = ["landed_at", *LINE_KEY]
        latest_status = max_by("new_status", struct(*order_by)).alias("status")
        current_df = materialize(lines.groupBy("manga_id").agg(latest_status))
        previous_df = self.statuses_before(current_df, batch_id)
        # Previous statuses have a null landed_at, so they sort before this batch's rows.
        combined = lines.unionByName(
            previous_df.toDF("manga_id", "new_status"), allowMissingColumns=True
        )
        self.alerts.put(self._changes(combined, order_by), batch_id)
        self.log_changes(previous_df, current_df, batch_id)

    def _changes(self, df: DataFrame, order_by: list[str]) -> DataFrame:
        chunk_columns = {
            "minute": left(col("landed_at").cast("string"), lit(16)),
            "piece": floor(col("line_no") / self.lines_per_piece),
        }
        partition_levels = [
            ["manga_id", "landed_at", "object_key", "piece"],
            ["manga_id", "minute"],
            ["manga_id"],
        ]
        lagged = with_previous(
            df.withColumns(chunk_columns), "new_status", partition_levels, order_by
        )
        changes = lagged.filter(col("previous") != col("new_status"))
        return changes.withColumnRenamed("previous", "old_status")


class NewTitles(StreamJob):
    """Detects IDs that have never appeared in the snapshot, which is read once at startup."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str, snapshot: DataFrame) -> None:
        super().__init__(spark, location)
        self.known_ids = self.table("known_ids", "manga_id string")
        self.known_ids.put(snapshot.select("manga_id").distinct(), batch_id=0)

    @property
    def sightings(self) -> BatchTable:
        """The unknown IDs seen in each batch."""
        return self.table(
            "sightings",
            "manga_id string, first_landed_at timestamp_ntz, first_load_date date, "
            "n_records bigint",
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return parse_records_with_id(stream).select(
            "manga_id",
            col("landed_at").alias("first_landed_at"),
            col("load_date").alias("first_load_date"),
            lit(1).alias("n_records"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_titles = _aggregate_by_title(batch_df).join(
            self.known_ids.read(), "manga_id", "anti"
        )
        self.sightings.put(new_titles, batch_id)

    def titles(self) -> DataFrame:
        """Return all unknown IDs seen so far, with their first-seen time and record count."""
        return _aggregate_by_title(self.sightings.read())


def _aggregate_by_title(df: DataFrame) -> DataFrame:
    return df.groupBy("manga_id").agg(
        F.min("first_landed_at").alias("first_landed_at"),
        F.min("first_load_date").alias("first_load_date"),
        F.sum("n_records").alias("n_records"),
    )
