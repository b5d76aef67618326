"""The shared folder jobs write their intermediate tables to."""

from __future__ import annotations

from shelfscope.session import path_exists, run_dir, shared_dir


def test_shared_folder_is_the_session_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert shared_dir(spark) == folder


def test_run_folders_are_new_and_under_the_shared_folder(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b
    assert a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
    assert not path_exists(spark, a)
    spark.range(3).write.parquet(a)
    assert path_exists(spark, a)
