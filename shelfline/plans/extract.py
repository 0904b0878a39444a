"""The extract job: paginate through the API and land each run as JSON Lines by load date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    lit,
    regexp_replace,
    transform,
    when,
)

from shelfline.dates import Dates
from shelfline.functions.clock import format_timestamp
from shelfline.paths import staging_area
from shelfline.sources import objects, paging
from shelfline.sources.envelope import page_records
from shelfline.sources.paged_api import Api
from shelfline.sources.raw_zone import DATA_SUFFIX, RawZone
from shelfline.workspace import materialize, staged


def extract(
    zone: RawZone, api: Api, dates: Dates, records_per_file: int = 250_000
) -> DataFrame:
    """Land the runs for the given logical dates and return each run's ``outcome`` and ``error``.

    ``api`` defines the endpoints, page size and retry policy. Each run is written as one or more
    numbered part files under its ``run_key``, the directory ``load_date=DATE/manga_STAMP_RUN``.
    Object keys therefore sort by start time, run and offset, and nothing is overwritten. A run
    becomes visible to readers only once all its parts are published, so a failed or interrupted
    run leaves no partial data to load.
    """
    runs, log = api.fetch(zone.spark, dates)
    run_dir = concat_ws(
        "_", lit("manga"), "run_stamp", _to_sortable_string(col("run_id"))
    )
    with staged(paging.resolve_pages(runs, log, api.policy)) as pages:
        outcomes = materialize(
            paging.resolve_run_outcomes(runs, pages)
            .withColumn("run_stamp", format_timestamp(col("started_at")))
            .withColumn("run_key", zone.key_in(col("load_date"), run_dir))
        )
        chunks = _build_file_chunks(
            paging.finished_run_pages(outcomes, pages, log), records_per_file
        )
        finished_runs = outcomes.filter(col("outcome") == "finished").select("run_key")
        with staging_area(zone.root) as staging_dir:
            objects.write_objects(chunks, staging_dir, order_by=["page_offset"])
            objects.publish(finished_runs.toDF("object_key"), staging_dir, zone.root)
    return outcomes.replace("finished", "landed", "outcome")


def count_landed(zone: RawZone, outcomes: DataFrame, dates: Dates) -> DataFrame:
    """Add ``n_records`` to the extract ``outcomes`` by counting the lines in each run's files."""
    run_key = regexp_replace("object_key", r"/part-[^/]*\z", "").alias("run_key")
    record_counts = (
        zone.read_lines(dates).groupBy(run_key).agg(count("*").alias("n_records"))
    )
    return outcomes.join(record_counts, "run_key", "left").fillna(0, "n_records")


def _build_file_chunks(pages: DataFrame, records_per_file: int) -> DataFrame:
    part_no = expr(f"page_offset div {records_per_file:d}")
    lines = transform(
        page_records(paging.BODY)["text"], lambda text: concat(text, lit("\n"))
    )
    return pages.select(
        format_string(f"%s/part-%010d{DATA_SUFFIX}", "run_key", part_no).alias(
            "object_key"
        ),
        "page_offset",
        concat_ws("", lines).alias("content"),
    )


def _to_sortable_string(number: Column) -> Column:
    """Format a 64-bit integer to sort numerically as text. Negatives are offsets from -2**63."""
    sign = when(number < 0, "-").otherwise("")
    return format_string("%s%019d", sign, number.bitwiseAND(2**63 - 1))
