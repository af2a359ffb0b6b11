"""Tests for the jobs' cluster assumptions: a shared directory is available, and cached data can be lost."""

from types import SimpleNamespace

import pytest
from wickline.session import (
    CHECKPOINT_DIR,
    checkpoint_dataframe,
    new_scratch_path,
    session_settings,
)


def test_scratch_tables_and_checkpoints_use_shared_directory(spark):
    shared_dir = spark.conf.get(CHECKPOINT_DIR)
    assert new_scratch_path(spark, "job").startswith(f"{shared_dir}/job-")
    assert checkpoint_dataframe(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_path_raises_on_cluster_without_shared_directory():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        new_scratch_path(yarn_session, "job")


def test_session_settings_are_temporary_and_do_not_override_user_conf(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_settings(spark, {configured_key: "1", unset_key: "1"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "1")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
