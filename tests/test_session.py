"""Session settings, the shared folder and workspaces."""

from __future__ import annotations

from dockyard.session import Workspace, scale_conf, shared_dir


def test_scale_conf_grows_with_input_and_stays_bounded():
    small = scale_conf(10 * 2**20)
    large = scale_conf(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == "200000"
    assert int(scale_conf(2 * 2**40)["spark.sql.shuffle.partitions"]) == 8192


def test_workspaces_are_separate_and_below_the_shared_folder(spark):
    a, b = Workspace(spark, "job"), Workspace(spark, "job")
    root = shared_dir(spark).replace("file:", "")
    assert a.root != b.root and a.root.startswith(root) and b.root.startswith(root)
    assert a.table("t") != b.table("t")
    assert spark.catalog.databaseExists(a.database)
