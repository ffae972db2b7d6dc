"""Where jobs keep the files they write: tables, stream checkpoints and reports.

Everything lives under the shared folder named by ``spark.checkpoint.dir`` so that a
lost executor or a restarted driver finds it again. The setting is read from the
session; a local session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job output, taken from ``spark.checkpoint.dir``.

    Only a local-mode session may fall back to a new temporary folder; on a cluster a
    machine-local folder would vanish with its executor, so the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="ratingscope-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name, unique to this call, for the files one job run writes."""
    return f"{scratch_root(spark)}/ratingscope/{label}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read from there.

    For tables that a job uses more than once or builds on round after round: later steps
    neither repeat the work before them nor lose it with an executor.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
