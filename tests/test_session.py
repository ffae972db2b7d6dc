"""Where job outputs go: the session's checkpoint folder, a new subfolder per run."""

from ratingscope.session import new_run_dir, scratch_root


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = scratch_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(f"{root}/ratingscope/job-") and b.startswith(f"{root}/ratingscope/job-")
    assert spark.sparkContext.getCheckpointDir() is not None
