"""Choice of the shared work folder (stand-in session objects, no Spark needed)."""

from __future__ import annotations

import os

import pytest

from recordflow.session import checkpoint_root


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self._dir = current

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path


class _Conf:
    def __init__(self, values):
        self._values = values

    def get(self, key, default=None):
        return self._values.get(key, default)


class _Session:
    def __init__(self, master, current=None, conf=None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf or {})


def test_uses_the_folder_the_session_names():
    s = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared/ck"})
    assert checkpoint_root(s) == "hdfs:///shared/ck"


def test_keeps_an_already_set_folder():
    s = _Session("k8s://cluster", current="s3a://bucket/ck/")
    assert checkpoint_root(s) == "s3a://bucket/ck"


def test_local_mode_without_a_setting_gets_a_fresh_folder():
    s = _Session("local[2]")
    path = checkpoint_root(s)
    assert os.path.isdir(path) and checkpoint_root(s) == path


def test_cluster_without_a_setting_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))
