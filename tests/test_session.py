"""Tests for scratch storage and concurrent execution."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ebbmark.session import (
    build_session,
    checkpointed,
    run_concurrently,
    new_scratch_path,
    staged,
    staging,
)


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "any").startswith(checkpoint_dir)
    df = checkpointed(spark.range(3))
    assert any(Path(checkpoint_dir).glob("*/rdd-*"))
    assert df.count() == 3


def test_checkpoints_use_reconfigured_checkpoint_dir(spark, tmp_path):
    original_dir = spark.conf.get("spark.checkpoint.dir")
    build_session(settings={"spark.checkpoint.dir": str(tmp_path)})
    try:
        checkpointed_dfs = [checkpointed(spark.range(3)) for _ in range(2)]
    finally:
        build_session(settings={"spark.checkpoint.dir": original_dir})
    (checkpoint_dir,) = tmp_path.iterdir()
    assert len(list(checkpoint_dir.glob("rdd-*"))) == len(checkpointed_dfs)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_spark, "any")


def test_staging_cleans_up_only_its_own_files_on_error(spark):
    unrelated_df = staged(spark.range(2))
    with pytest.raises(KeyError), staging(spark) as stage:
        files = [
            Path(urlparse(file).path) for file in stage(spark.range(3)).inputFiles()
        ]
        assert files and all(map(Path.exists, files))
        raise KeyError
    assert not any(map(Path.exists, files))
    assert unrelated_df.count() == 2


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
