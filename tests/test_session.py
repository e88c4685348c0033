"""Where the jobs keep checkpoints and run outputs."""

import pytest

from spinlog.session import checkpoint_root, new_run_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    def __init__(self, conf, folder):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(folder)


def test_setting_wins_over_context_folder():
    session = _Session({"spark.checkpoint.dir": "/shared/ckpt/"}, "/other")
    assert checkpoint_root(session) == "/shared/ckpt"


def test_context_folder_when_setting_absent():
    session = _Session({}, "/shared/ctx/abc")
    assert checkpoint_root(session) == "/shared/ctx/abc"


def test_no_folder_at_all_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session({}, None))


def test_run_dirs_are_never_reused():
    session = _Session({"spark.checkpoint.dir": "/shared/ckpt"}, None)
    first, second = new_run_dir(session, "ingest"), new_run_dir(session, "ingest")
    assert first != second
    assert first.startswith("/shared/ckpt/spinlog/ingest-")


def test_live_session_has_a_folder(spark):
    assert checkpoint_root(spark)
