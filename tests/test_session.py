"""Test the storage locations of checkpoints and other intermediate results."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from talkdex.session import checkpoint, new_work_folder, get_shared_folder
from talkdex.sources.filesystem import Location


def session_without_shared_folder(master: str) -> Mock:
    spark = Mock(conf={})
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_work_folders_and_checkpoints_are_under_shared_folder(spark):
    shared = Location(spark, get_shared_folder(spark)).qualified()
    assert Location(spark, new_work_folder(spark, "x")).qualified().startswith(shared)
    checkpoints = Location(spark, spark.sparkContext.getCheckpointDir())
    existing = set(checkpoints.child_names())
    df = checkpoint(spark.range(5))
    assert (
        checkpoints.qualified().startswith(shared)
        and set(checkpoints.child_names()) - existing
    )
    assert df.count() == 5


def test_cluster_uses_configured_checkpoint_dir():
    spark = session_without_shared_folder("yarn")
    spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_shared_folder(spark) == "hdfs:///shared"


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder("yarn"))


def test_local_mode_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = session_without_shared_folder("local[2]")
    folder = get_shared_folder(spark)
    assert Path(folder).parent == tmp_path
    spark.sparkContext.setCheckpointDir.assert_called_once_with(folder)
