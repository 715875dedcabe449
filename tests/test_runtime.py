from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from gatehouse.runtime.actions import run_concurrently
from gatehouse.runtime.scratch import scratch_scope, get_shared_folder, stage


def get_input_file_path(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_stage_writes_to_configured_checkpoint_dir(spark):
    assert get_input_file_path(stage(spark.range(3))).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_path = get_input_file_path(stage(spark.range(3)))
    with scratch_scope(spark):
        (scoped_path,) = run_concurrently(
            lambda: get_input_file_path(stage(spark.range(3)))
        )
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1 / 0, lambda: results.append(spark.range(3).count()))
    assert results == [3]
