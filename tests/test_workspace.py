"""Test that intermediate results are written to the cluster's configured shared folder."""

from types import SimpleNamespace

import pytest

from shelfline.paths import STAGING_FOLDER, child_folders
from shelfline.session import run_concurrently
from shelfline.workspace import (
    SHARED_FOLDER_SETTING,
    job_scope,
    materialize,
    shared_folder,
    staged,
)
from tests.helpers import files_under


def test_materialize_truncates_lineage_using_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 5


def test_staged_table_is_cleaned_up_on_error(spark):
    staging_dir = f"{shared_folder(spark)}/{STAGING_FOLDER}"
    with pytest.raises(KeyboardInterrupt), staged(spark.range(5)):
        assert files_under(staging_dir)
        raise KeyboardInterrupt
    assert not files_under(staging_dir)


def test_job_scope_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(5))
    existing_folders = set(child_folders(shared_folder(spark)))
    with job_scope():
        run_concurrently(spark, [lambda: materialize(existing_df)] * 2)
        assert len(set(child_folders(shared_folder(spark))) - existing_folders) == 2
    assert (
        set(child_folders(shared_folder(spark))) == existing_folders
        and existing_df.count() == 5
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
