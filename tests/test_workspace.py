"""Tests for working directory resolution and scoped Spark configuration defaults."""

from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from probelake.workspace import (
    default_settings,
    new_folder,
    shared_folder,
    with_default_settings,
)


def test_working_directories_use_session_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=None
    )
    assert new_folder(session, "job").startswith("hdfs:///shared/probelake/job-")


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_respect_session_config_and_revert_on_error(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with pytest.raises(InterruptedError), default_settings(
        spark, {configured_key: 3, unset_key: 5}
    ):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
        raise InterruptedError
    assert spark.conf.get(unset_key, None) is None


def test_with_default_settings_inherits_session_config_without_modifying_it(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {"spark.sql.caseSensitive": "true"}):
        df = with_default_settings(spark.range(3), {configured_key: 3, unset_key: 5})
    settings = list(
        map(
            df.sparkSession.conf.get,
            (configured_key, unset_key, "spark.sql.caseSensitive"),
        )
    )
    assert (settings, df.count()) == (["8", "5", "true"], 3)
    assert spark.conf.get(unset_key, None) is None
    assert SparkSession.getActiveSession().conf.get(unset_key, None) is None
