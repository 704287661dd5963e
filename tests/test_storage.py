from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger import storage
from skyledger.session import default_settings, run_concurrently
from skyledger.storage import CHECKPOINT_DIR


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3), "test").inputFiles()
    assert files
    assert all(spark.conf.get(CHECKPOINT_DIR) in file for file in files)


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = Path(storage.scratch_folder(spark, "test"))
    with pytest.raises(KeyError), storage.scratch_scope():
        inner_dir = Path(storage.scratch_folder(spark, "test"))
        raise KeyError
    assert outer_dir.exists() and not inner_dir.exists()


def test_checkpoint_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    storage.checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) > checkpoints_before


def test_cluster_session_requires_checkpoint_dir():
    # Stub a session running on a cluster.
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cached_context_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), storage.cached(df):
        raise KeyError
    assert not df.storageLevel.useMemory


def test_default_settings_preserve_session_config_and_are_unset_on_exit(
    spark, configure
):
    configure("skyledger.test.chosen", "mine")
    defaults = {"skyledger.test.chosen": "default", "skyledger.test.open": "default"}
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["mine", "default"]
    assert [spark.conf.get(key, None) for key in defaults] == ["mine", None]


def test_run_concurrently_propagates_job_errors(spark):
    assert run_concurrently(spark, lambda size: spark.range(size).count(), [3, 1]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0, 2])
