"""Test tag suggestions against a brute-force reference. All titles and tags are synthetic."""

import random
from collections import Counter
from itertools import permutations
from pathlib import Path

import pytest

from shelfline.learning.tag_suggestions import recommend_tags

TAG_SETS_SCHEMA = "manga_id string, tags array<string>"


def make_tag_sets_df(spark, tag_sets):
    return spark.createDataFrame(
        [(str(n), sorted(tags)) for n, tags in enumerate(tag_sets)], TAG_SETS_SCHEMA
    )


def suggest_tags_brute_force(tag_sets):
    """For each tag set, yield the five highest-scoring tags it does not already contain."""
    tag_counts = Counter(tag for tags in tag_sets for tag in tags)
    pair_counts = Counter(pair for tags in tag_sets for pair in permutations(tags, 2))
    weights = {
        pair: int(n / (tag_counts[pair[0]] + 5) * 1_000_000)
        for pair, n in pair_counts.items()
    }
    for tags in tag_sets:
        scored = (
            (
                -sum(weights.get((source_tag, tag), 0) for source_tag in tags),
                -tag_counts[tag],
                tag,
            )
            for tag in tag_counts.keys() - tags
        )
        yield [tag for *_, tag in sorted(scored)[:5]]


def get_shuffle_file_sizes(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    files = (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    )
    return {path: spark._jvm.java.io.File(str(path)).length() for path in files}


@pytest.mark.parametrize("depth", [2, 12, 512])
def test_suggestions_match_brute_force_across_depths_and_blocks(
    spark, monkeypatch, depth
):
    monkeypatch.setattr("shelfline.learning.tag_suggestions._VOTES_PER_BLOCK", 50_000)
    rng = random.Random(depth)
    tag_names = [f"{prefix}{n}" for n in range(20) for prefix in "aZｚ😀"]
    weights = [1 / rank for rank in range(1, len(tag_names) + 1)]
    tag_sets = [
        set(rng.choices(tag_names, weights, k=rng.randint(1, 7))) for _ in range(600)
    ]
    tag_sets += [{"alone"}, {"one", "other"}, set(tag_names[2:]), set()]
    rows = recommend_tags(make_tag_sets_df(spark, tag_sets), depth=depth).collect()
    rows.sort(key=lambda row: int(row.manga_id))
    visible_tag_sets = [
        tags - {row.hidden_tag} for tags, row in zip(tag_sets, rows, strict=True)
    ]
    assert [row.suggestions for row in rows] == list(
        suggest_tags_brute_force(visible_tag_sets)
    )


def test_suggestions_fall_back_to_popularity_without_cooccurrence(spark):
    rows = (
        recommend_tags(make_tag_sets_df(spark, ["a", "b", "c", "c"]))
        .orderBy("manga_id")
        .collect()
    )
    assert ["".join(row.suggestions) for row in rows] == ["cb", "ca", "ab", "ab"]


def test_per_title_scores_are_not_shuffled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    tag_names = [f"tag {n}" for n in range(60)]
    tag_sets = [rng.sample(tag_names, 6) for _ in range(4_000)]
    existing_files = get_shuffle_file_sizes(spark)
    suggestions_df = recommend_tags(make_tag_sets_df(spark, tag_sets))
    assert len(suggestions_df.collect()) == len(tag_sets)
    shuffle_bytes = sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in existing_files
    )
    assert 0 < shuffle_bytes < 500 * len(tag_sets)
