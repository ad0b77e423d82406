"""Session helpers."""

from __future__ import annotations

from kitchen_ledger.session import checkpoint_root, input_bytes, new_run_folder, tune_for_input


def test_tuning_follows_input_size(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert input_bytes(spark, sf001) > 0
        got = tune_for_input(spark, sf001, partition_bytes=64 * 1024)
        assert int(got["spark.sql.shuffle.partitions"]) >= spark.sparkContext.defaultParallelism
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(64 * 1024)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """A stand-in session whose checkpoint folder is unset."""

    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_unset_checkpoint_folder_on_local_master_gets_a_fresh_one():
    import pytest

    local = _Session("local[2]")
    root = checkpoint_root(local)
    assert local.sparkContext.dir == root
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://cluster:7077"))
