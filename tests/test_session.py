"""Tests for the shared scratch directory and concurrent job submission."""

from unittest.mock import Mock

import pytest

from renewlens.session import (
    drop_materialized,
    materialize,
    new_scratch_path,
    run_concurrently,
    get_scratch_dir,
)
from renewlens.sources import files


def session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///scratch/")
    assert new_scratch_path(spark).startswith("hdfs:///scratch/renewlens-")
    assert new_scratch_path(spark) != new_scratch_path(spark)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(session(master))


def test_local_session_falls_back_to_temp_dir():
    spark = session("local[4]")
    scratch_dir = get_scratch_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(scratch_dir)


def test_drop_materialized_deletes_only_materialized_data(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = materialize(source_df)
    scratch_file = materialized_df.inputFiles()[0]
    drop_materialized(source_df)
    drop_materialized(materialized_df)
    assert source_df.count() == 3 and not files.exists(spark, scratch_file)


def test_run_concurrently_preserves_result_order_and_job_description(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly run")
    try:
        tasks = [
            spark.range(5).count,
            lambda: sc.getLocalProperty("spark.job.description"),
        ]
        assert run_concurrently(spark, tasks) == [5, "nightly run"]
    finally:
        sc.setJobDescription(None)
