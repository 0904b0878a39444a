"""Compare each exact query with its SQL or brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfline.named_queries import QUERIES
from tests.brute_force import api, feed, loads
from tests.brute_force.records import VALUES
from tests.brute_force.tables import n_distinct, pick, values
from tests.helpers import assert_same_rows, collect_rows

SQL_REFERENCE_QUERIES = [
    "build_avg_year",
    "build_daily_counts",
    "carried_forward_counts",
    "chapter_progress",
    "compact_raw_files",
    "copied_raw_objects",
    "current_catalogue",
    "dormant_ongoing_titles",
    "endpoint_health",
    "ensure_tables",
    "export_csv",
    "field_completeness",
    "landing_delays",
    "list_raw_files",
    "load_volume_anomalies",
    "mart_avg_year",
    "mart_daily_counts",
    "mart_summary",
    "outdated_mart_rows",
    "raw_ready",
    "refresh_marts",
    "repair_repeated_keys",
    "rest_retry_scan",
    "snapshot_changes",
    "snapshot_filter",
    "snapshot_gaps",
    "status_transitions",
    "status_trend",
    "summary_rollup",
    "tag_pairs",
    "title_history",
    "top_tags_by_status",
]

BRUTE_FORCE_REFERENCES = {
    "backfill_range": loads.backfill_range,
    "batch_row_count": feed.batch_row_count,
    "coercion_audit": feed.coercion_audit,
    "concurrent_daily_loads": loads.load_snapshot,
    "conflicting_records": feed.conflicting_records,
    "consolidate_works": feed.consolidate_works,
    "daily_run": loads.daily_run,
    "extract_to_raw": api.extract_to_raw,
    "flatten_tags": feed.make_record_query("tags", "n_tags"),
    "link_id_aliases": feed.link_id_aliases,
    "link_works_by_title": feed.link_works_by_title,
    "load_on_arrival": loads.load_on_arrival,
    "load_snapshot": loads.load_snapshot,
    "normalize_records": feed.make_record_query("manga_id", *VALUES, "load_date"),
    "paging_overlap": api.paging_overlap,
    "parse_json_lines": feed.parse_json_lines,
    "purge_titles": feed.purge_titles,
    "record_schema_drift": feed.record_schema_drift,
    "reload_late_dates": loads.reload_late_dates,
    "resolve_id": feed.make_record_query("manga_id", "id_source"),
    "resolve_last_chapter": feed.make_record_query("last_chapter"),
    "resolve_status": feed.make_record_query("status"),
    "resolve_title": feed.make_record_query("title"),
    "resolve_updated_at": feed.make_record_query("updated_text", "updated_at"),
    "resolve_year": feed.make_record_query("year"),
    "rest_failover_scan": api.rest_failover_scan,
    "scan_raw_partition": loads.scan_raw_partition,
    "stage_batch": loads.stage_batch,
    "stale_update_audit": feed.stale_update_audit,
    "stream_endpoint_errors": api.stream_endpoint_errors,
    "stream_failover_delay": api.stream_failover_delay,
    "stream_new_titles": feed.stream_new_titles,
    "stream_record_versions": feed.stream_record_versions,
    "stream_status_changes": feed.stream_status_changes,
    "stream_status_counts": feed.stream_status_counts,
    "title_language_coverage": feed.title_language_coverage,
    "upsert_snapshot": loads.upsert_snapshot,
}


@pytest.fixture(scope="module")
def running(request, spark, tables):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run, name, spark, tables) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(name, running):
    """Wait for the query ``name`` and return its rows."""
    return running[name].result()


def run(name, spark, tables):
    return collect_rows(QUERIES[name](spark, tables.folder))


@pytest.mark.parametrize("name", BRUTE_FORCE_REFERENCES)
def test_query_matches_brute_force(name, rows, tables):
    assert_same_rows(rows, BRUTE_FORCE_REFERENCES[name](tables))


@pytest.mark.parametrize("name", ["rest_paged_scan", "unwrap_envelope"])
def test_records_preserve_values_and_field_order(name, rows, tables):
    actual = [row | {"record": api.reformat_json(row["record"])} for row in rows]
    assert_same_rows(actual, getattr(api, name)(tables))


@pytest.mark.parametrize("name", ["land_raw_jsonl"])
def test_landed_files_preserve_record_order(rows, tables):
    def get_ordered_records(lines):
        lines = sorted(
            lines, key=lambda row: values(row, "load_date", "object_key", "line_no")
        )
        return [
            (row["load_date"], row["line_no"], api.reformat_json(row["line"]))
            for row in lines
        ]

    assert get_ordered_records(rows) == get_ordered_records(api.landed_lines(tables))


@pytest.mark.parametrize("name", ["failed_runs"])
def test_failed_runs_are_reported_with_an_error(rows, tables):
    assert all(row.pop("error") for row in rows)
    assert_same_rows(rows, api.failed_runs(tables))


@pytest.mark.parametrize("name", ["tag_bridge"])
def test_tag_bridge_has_one_key_per_name(rows, tables):
    n_pairs = n_distinct(rows, "tag_name", "tag_key")
    assert n_pairs == n_distinct(rows, "tag_name") == n_distinct(rows, "tag_key")
    bridge_rows = [
        pick(row, "manga_id", "tag_name", "position", "n_titles") for row in rows
    ]
    assert_same_rows(bridge_rows, feed.tag_bridge(tables))
