"""Choosing the shared checkpoint folder."""

from __future__ import annotations

from fleetlens.session import checkpoint_dir


class _Context:
    def __init__(self, master, current=None):
        self.master, self._dir = master, current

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
    def __init__(self, master, conf=None, current=None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf or {})


def test_uses_the_folder_the_session_names():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ck"})
    assert checkpoint_dir(session) == "hdfs:///shared/ck"


def test_keeps_a_folder_already_set():
    assert checkpoint_dir(_Session("yarn", current="s3a://bucket/ck")) == "s3a://bucket/ck"


def test_without_a_setting_every_master_uses_the_warehouse():
    for master in ("yarn", "local[2]"):
        session = _Session(master, {"spark.sql.warehouse.dir": "hdfs:///warehouse/"})
        assert checkpoint_dir(session) == "hdfs:///warehouse/_checkpoints"
