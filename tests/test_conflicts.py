"""Tests for the key conflict audit: shuffle behaviour and counts on edge cases."""

from pyspark.sql.functions import col, lit

from shelfline import schemas
from shelfline.operators.records import normalize
from shelfline.quality.raw_feed import find_key_conflicts
from tests.helpers import D1, D2, final_plan, raw_lines


def make_normalised_df(spark, rows):
    """Build normalised records from (id, load date, object key, title, year) tuples."""
    padded_rows = [
        (manga_id, title, None, None, year, None, None, date, object_key)
        for manga_id, date, object_key, title, year in rows
    ]
    return spark.createDataFrame(padded_rows, f"{schemas.SNAPSHOT}, object_key string")


def test_conflict_plan_has_one_parse_and_two_shuffles(spark, capsys):
    lines_df = raw_lines(
        spark, {D1: [{"id": "a", "status": "x"}, {"id": "a", "status": "y"}]}
    )
    plan = final_plan(find_key_conflicts(normalize(lines_df)), capsys)
    assert plan.count("parseJson(concat([, line") == 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_nulls_count_as_values_and_grouping_keys_but_not_source_objects(spark):
    rows = [
        ("same", D1, "1", "x", 1),
        ("same", D1, "2", "x", 1),
        ("same", D2, "3", "y", 1),
    ]
    rows += [("void", D1, "1", None, None), ("void", D1, None, None, None)]
    rows += [("gap", D1, "1", None, None), ("gap", D1, "1", "", None)] * 2
    rows += [("", D1, "1", "x", 1), ("", D1, "2", "X", 1), ("", D1, None, "x", None)]
    rows += [(None, None, None, None, None), (None, None, None, None, 0)]
    actual = (
        find_key_conflicts(make_normalised_df(spark, rows))
        .orderBy("manga_id")
        .collect()
    )
    assert actual == [
        (None, None, 2, 2, 0, "year"),
        ("", D1, 3, 3, 2, "title,year"),
        ("gap", D1, 4, 2, 1, "title"),
    ]
    assert find_key_conflicts(make_normalised_df(spark, [])).isEmpty()


def test_skewed_key_uses_partial_aggregation_without_collecting_rows(spark, capsys):
    row_id = col("id")
    skewed_df = spark.range(0, 30_000, numPartitions=6).select(
        lit("a").alias("manga_id"),
        lit(D1).alias("load_date"),
        (row_id % 10_000).cast("string").alias("title"),
        (row_id % 7).cast("string").alias("object_key"),
    )
    conflicts_df = find_key_conflicts(
        make_normalised_df(spark, [])
        .limit(0)
        .unionByName(skewed_df, allowMissingColumns=True)
    )
    assert conflicts_df.collect() == [("a", D1, 30_000, 10_000, 7, "title")]
    plan = final_plan(conflicts_df, capsys)
    shuffle_inputs = [
        subplan.splitlines()[1]
        for subplan in plan.split("Exchange hashpartitioning")[1:]
    ]
    assert shuffle_inputs and all("partial_" in node for node in shuffle_inputs)
    assert "collect_" not in plan
