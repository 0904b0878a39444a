"""Tests for the physical plan properties that jobs rely on at scale."""

import os
import re

import pytest
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from shelfline.operators.calendar import filter_by_dates
from shelfline.operators.merge import merge, find_duplicate_keys, upsert_rows
from shelfline.operators.records import normalize
from shelfline.operators.skew import join_skewed
from shelfline.operators.versions import daily_rows
from shelfline.sources import datasets, paging
from shelfline.sources.paged_api import RecordedApi
from shelfline.sources.queries import snapshot_filter
from tests import odd_catalogue
from tests.helpers import (
    D1,
    D2,
    assert_same_rows,
    final_plan,
    write_raw_file,
    collect_rows,
    snapshot_rows,
)

# Lower the AQE thresholds so that a partition of a few kilobytes counts as large.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(odd_catalogue.write(tmp_path_factory.mktemp("plans")))


@pytest.fixture
def flooded(spark, settings):
    """Return a skewed single-date snapshot in which one hot key holds a third of the rows."""
    settings(SMALL_CLUSTER_CONF)
    row_id = col("id")
    skewed_df = spark.range(0, 30_000, numPartitions=6).select(
        when(row_id % 3 == 0, 0).otherwise(row_id).cast("string").alias("manga_id"),
        md5(row_id.cast("string")).alias("title"),
        lit(D1).alias("load_date"),
    )
    return (
        snapshot_rows(spark, [])
        .limit(0)
        .unionByName(skewed_df, allowMissingColumns=True)
    )


def test_normalize_avoids_python_udfs_and_shuffles(spark, folder, capsys):
    plan = final_plan(
        normalize(datasets.read_table(spark, folder, "raw_lines")), capsys
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("parseJson(concat([, line") == 1


def test_parsed_feed_is_not_broadcast_and_threshold_is_unchanged(
    spark, folder, settings, capsys
):
    threshold = str(os.path.getsize(f"{folder}/raw_lines.parquet") // 10)
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    parsed_df = normalize(datasets.read_archive(spark, folder)).select(
        "manga_id", "status"
    )
    spark.range(10**9).selectExpr("string(id) AS manga_id").join(
        parsed_df, "manga_id"
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold


def test_extract_parses_response_bodies_only_for_requested_runs(spark, capsys):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    api = RecordedApi(
        datasets.read_runs(spark, folder), datasets.read_request_log(spark, folder)
    )
    runs_df, log_df = api.fetch(spark, D1)
    run_ids = {row.run_id for row in runs_df.collect()}
    assert (
        0
        < log_df.count()
        == api.log.filter(col("run_id").isin(run_ids)).count()
        < api.log.count()
    )
    assert "Exchange hashpartitioning" not in final_plan(log_df, capsys)


def test_lines_are_numbered_without_a_shuffle(zone, bucket, capsys):
    write_raw_file(bucket, D1, "a.jsonl", "x", "y")
    assert not re.search(
        r" Exchange|Sort", final_plan(zone.read_numbered_lines(D1), capsys)
    )


def test_snapshot_filter_scans_only_latest_date(spark, folder, warehouse, capsys):
    warehouse.snapshot.overwrite(
        snapshot_rows(spark, [("a", D1, None), ("a", D2, None)])
    )
    [file] = snapshot_filter(spark, warehouse.root).inputFiles()
    assert f"tables/ods_manga/load_date={D2}/" in file
    dump_df = snapshot_filter(spark, folder)
    dump_df.explain("formatted")
    assert (
        "EqualTo(load_date," in capsys.readouterr().out
        and folder in dump_df.inputFiles()[0]
    )


def test_resolve_pages_does_not_shuffle_response_bodies(spark, folder, capsys):
    log_df = datasets.read_table(spark, folder, "api_responses")
    paging.resolve_pages(datasets.read_runs(spark, folder), log_df).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs
    assert not any("body" in columns for columns in shuffle_inputs)


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, folder, capsys):
    snapshot_df = filter_by_dates(datasets.read_snapshot(spark, folder), D1)
    daily_rows(snapshot_df, "status").explain("formatted")
    plan = capsys.readouterr().out
    assert f"EqualTo(load_date,{D1})" in plan
    assert "tags" not in plan


def test_read_by_date_prunes_other_partitions(spark, warehouse):
    warehouse.snapshot.overwrite(
        snapshot_rows(spark, [("a", D1, None), ("a", D2, None)])
    )
    [file] = warehouse.snapshot.read(D2).inputFiles()
    assert f"/load_date={D2}/" in file


def test_large_partition_is_written_by_multiple_tasks(warehouse, flooded):
    warehouse.snapshot.overwrite(flooded)
    assert len(warehouse.snapshot.read(D1).inputFiles()) > 1


def test_self_join_with_aggregate_uses_skew_join(flooded, capsys):
    joined_df = join_skewed(flooded, flooded.groupBy("manga_id").count(), ["manga_id"])
    assert "skew=true" in final_plan(joined_df, capsys)


def test_merge_uses_skew_join(flooded, capsys):
    assert "skew=true" in final_plan(merge(flooded, daily_rows(flooded)), capsys)


def test_upsert_matches_merge_and_distributes_hot_key(spark, flooded):
    target_df = flooded.union(
        snapshot_rows(spark, [("1", D1, "old"), ("2", D1, "old")] * 250)
    )
    batch_df = snapshot_rows(
        spark, [(key, D1, "new") for key in "0134"] + [("0", D2, None)]
    )
    upserted_df = upsert_rows(
        target_df, batch_df, find_duplicate_keys(target_df), copies_per_share=250
    )
    assert_same_rows(
        upserted_df, collect_rows(merge(target_df, batch_df).drop("action"))
    )
    partition_counts_df = (
        upserted_df.filter("manga_id = '0'").groupBy(spark_partition_id()).count()
    )
    assert max(count for _, count in partition_counts_df.collect()) <= 2_500


def test_upsert_uses_skew_join(flooded, capsys):
    upserted_df = upsert_rows(
        flooded, daily_rows(flooded), find_duplicate_keys(flooded)
    )
    assert "skew=true" in final_plan(upserted_df, capsys)
