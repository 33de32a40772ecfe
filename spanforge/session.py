"""Session helpers: time zone, shared work folder and lineage cuts.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that is the shared folder named by ``spark.checkpoint.dir``; the
jobs read it from the session and never fall back to a machine-local folder
there. Only a local-mode session without the setting (tests, a laptop) gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every date and hour in the jobs is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job output, from the session.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on the
    context). When neither is set, a local-mode session gets a new temporary
    folder; any other session must be configured, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="spanforge-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared folder, for iterative jobs.

    The result survives the loss of executors because it is written to the
    checkpoint folder rather than kept on the executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
