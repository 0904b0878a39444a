"""A streaming job that loads newly landed files and refreshes the marts."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfline.operators.calendar import load_dates
from shelfline.operators.marts import MARTS
from shelfline.operators.merge import get_latest_records
from shelfline.operators.records import normalize
from shelfline.plans.load import upsert
from shelfline.plans.refresh import refresh
from shelfline.schemas import SNAPSHOT_KEY
from shelfline.sources.dated_table import DatedTable
from shelfline.sources.raw_zone import RawZone
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.job import StreamJob
from shelfline.workspace import materialize

_FILES = (
    "object_key string, size_bytes bigint, modified_at timestamp_ntz, load_date date"
)
_SOURCES = "manga_id string, object_key string, load_date date"


class LoadOnArrival(StreamJob):
    """Loads each data file on arrival, then refreshes the marts for its load date.

    Spark's file source would skip some file names and keep every path in memory. Instead, each
    trigger lists the zone on the executors and compares it with the processed ``files`` table. Only
    new files are parsed. ``sources`` tracks each title's source files, so a record with a lower
    object key never overwrites one with a higher key, regardless of arrival order.
    """

    output_mode = "append"

    def __init__(
        self, warehouse: Warehouse, zone: RawZone, marts: Collection[str] = tuple(MARTS)
    ) -> None:
        super().__init__(warehouse.spark, f"{warehouse.root}/_watch")
        self.warehouse = warehouse
        self.zone = zone
        self.marts = marts
        self.files = DatedTable(self.spark, f"{self.location}/files", _FILES)
        self.sources = DatedTable(self.spark, f"{self.location}/sources", _SOURCES)

    def watch(self, every: str | None = None) -> StreamingQuery:
        """Poll the raw zone at interval ``every``; if unset, process available files and stop."""
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        return self.start(rate_reader.load(rowsPerBatch=1, numPartitions=1), every)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert records from new files and refresh the affected marts.

        Files are marked as processed last, and every earlier step is safe to retry.
        """
        data_files = self.zone.list_objects().filter("is_data")
        new_files = materialize(
            data_files.join(self.files.read(), self.files.columns, "anti")
        )
        if not (dates := load_dates(new_files)):
            return
        incoming = materialize(
            get_latest_records(normalize(self.zone.read_files(new_files)), "object_key")
        )
        latest_sources = self.sources.read(dates).groupBy(*SNAPSHOT_KEY)
        latest_sources = latest_sources.agg(F.max("object_key").alias("last_key"))
        is_latest = col("last_key").isNull() | (col("object_key") >= col("last_key"))
        updates = incoming.join(latest_sources, list(SNAPSHOT_KEY), "left").filter(
            is_latest
        )
        refresh(
            self.warehouse,
            upsert(self.warehouse, lambda: updates, dates).loaded,
            self.marts,
        )
        self.sources.append(incoming)
        self.files.append(new_files)
