"""Test the shared working directory and concurrent step execution."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from landfall import workspace


def test_checkpoints_and_default_output_use_shared_directory(spark):
    shared_dir = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    materialized_df = workspace.materialize(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(shared_dir) and any(
        checkpoint_dir.rglob("part-*")
    )
    assert materialized_df.count() == 3
    assert Path(workspace.output_folder(spark)).parent == Path(shared_dir)


def test_cluster_requires_configured_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.landfall.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.shared_folder(spark)


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert workspace.run_concurrently(spark, [spark.range(9).count, lambda: 1]) == [
        9,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, [spark.range(9).count, lambda: 1 / 0])
