"""Session helpers: scale settings and run folders."""

from __future__ import annotations

from tickforge.session import checkpoint_root, run_folder, scale_settings


def test_scale_settings_size_shuffle_partitions():
    assert scale_settings(1 << 30)["spark.sql.shuffle.partitions"] == "200"
    big = scale_settings(100 * (1 << 40))
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_run_folders_are_new_and_under_the_checkpoint_root(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark))
