"""The shared folder for checkpoints and job output comes from the session."""

from __future__ import annotations

from starloom.session import new_work_dir, shared_dir


def test_shared_dir_is_the_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir()
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second and first.startswith(folder.rstrip("/") + "/job-")
