"""Tests for where intermediate results are stored when no shared checkpoint directory is configured."""

import pytest

from bestiary.sources import workspace


@pytest.fixture
def no_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.no.such.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)


def test_local_session_uses_fallback_without_setting_checkpoint_dir(
    spark, no_shared_folder, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    assert workspace.materialize(spark.range(3), "numbers").count() == 3
    assert workspace.get_shared_root(spark) == workspace.get_shared_root(spark)


def test_cluster_requires_shared_checkpoint_dir(spark, no_shared_folder, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_root(spark)
