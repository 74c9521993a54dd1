"""Tests for scratch directories, caching and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfwatch.runtime import (
    cached,
    new_scratch_path,
    get_scratch_dir,
    staged,
    run_concurrently,
)


def make_stub_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs://scratch/"})
    assert new_scratch_path(session, "stage").startswith("hdfs://scratch/stage-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_stub_session(master, {}))


def test_staged_and_cached_clean_up_on_exit(spark):
    original_conf = spark.conf.getAll
    with staged(spark.range(5)) as staged_df, cached(staged_df.distinct()) as cached_df:
        assert cached_df.count() == 5
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
    assert not staged_file.exists() and not cached_df.is_cached
    assert spark.conf.getAll == original_conf


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
