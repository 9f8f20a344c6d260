"""Work folders come from spark.checkpoint.dir and are new for every run."""

from __future__ import annotations

from claimguard.session import run_dir, shared_dir


def test_run_dirs_are_under_the_shared_folder_and_unique(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.applicationId = "app-test"
        self.dirs = []

    def setCheckpointDir(self, d):
        self.dirs.append(d)


class _Session:
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_fallback_is_created_once_per_application():
    s = _Session("local[2]")
    first, second = shared_dir(s), shared_dir(s)
    assert first == second and s.sparkContext.dirs == [first]


def test_cluster_without_shared_folder_is_an_error():
    import pytest

    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn"))
