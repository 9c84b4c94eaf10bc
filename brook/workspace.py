"""Where jobs keep checkpoints, stream state and intermediate tables.

Everything goes under the session's ``spark.checkpoint.dir``, which on a
cluster must name a folder every executor can reach (HDFS, S3, ABFS ...).
Only a local-mode session without the setting gets a fresh temporary folder,
as in tests and single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="brook-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``; nothing else writes there."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage.

    Used where several branches of a plan read one expensive intermediate
    (such as decoded JSON), so it is computed once, and so that a lost
    executor does not force recomputation from the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
