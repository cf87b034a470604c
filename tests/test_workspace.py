"""Tests for materializing intermediate results."""

from unittest import mock

import pytest

from bounceback import workspace
from bounceback.concurrency import map_concurrently
from tests.support import count_rows_read


def test_materialize_writes_to_configured_shared_folder(spark):
    path, *_ = workspace.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get(workspace.SHARED_FOLDER_SETTING) in path


def test_get_shared_folder_raises_on_cluster_when_not_configured():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)


@pytest.mark.parametrize(("rows", "is_written"), [(10, False), (11, True), (500, True)])
def test_materialize_lookup_writes_full_table_only_above_max_rows(
    spark, rows, is_written
):
    lookup_df = workspace.materialize_lookup(spark.range(rows), max_rows=10)
    assert (lookup_df.count(), bool(lookup_df.inputFiles())) == (rows, is_written)


def test_materialize_lookup_scans_source_once_above_max_rows(spark):
    source_df = workspace.materialize(spark.range(10_000))
    keys_df = source_df.selectExpr("id % 50 AS key").distinct()
    assert (
        10_000
        <= count_rows_read(
            spark, lambda: workspace.materialize_lookup(keys_df, max_rows=10)
        )
        <= 10_050
    )


def test_map_concurrently_propagates_caller_job_tags(spark):
    sc = spark.sparkContext
    sc.addJobTag("nightly")
    try:
        has_tag_by_item = map_concurrently(
            spark, lambda item: "nightly" in sc.getJobTags(), range(3)
        )
    finally:
        sc.removeJobTag("nightly")
    assert has_tag_by_item == {0: True, 1: True, 2: True}
