"""Streaming state where buckets empty and batches stop half way."""

import datetime as dt

import pytest


def charge(i):
    return (1, f"t{i}", dt.date(2026, 1, 1 + i), -1000 * i)


def test_shared_folder_is_required_on_a_cluster():
    from types import SimpleNamespace
    from ledgerlink.session import checkpoint_root
    unset = SimpleNamespace(isDefined=lambda: False)
    context = SimpleNamespace(master="yarn", _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(getCheckpointDir=lambda: unset)))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf=SimpleNamespace(get=lambda *a: None), sparkContext=context))
