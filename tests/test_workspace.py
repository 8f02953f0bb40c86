"""Written tables go to the folder that all machines share."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from loansentry.sources.workspace import shared_root


def session(master: str, folder: str | None) -> SimpleNamespace:
    """As much of a session as the choice of the folder looks at."""
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: folder), sparkContext=SimpleNamespace(master=master))


def test_a_cluster_must_name_its_shared_folder():
    assert shared_root(session("spark://host:7077", "hdfs://store/work/")) == "hdfs://store/work"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session("yarn", None))
