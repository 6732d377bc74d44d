"""Work folders for jobs that write intermediate or side outputs.

Jobs never use a machine-local temporary folder: their folders live under the
shared checkpoint folder that the cluster names in ``spark.checkpoint.dir``
(or that the application set with ``SparkContext.setCheckpointDir``), so any
executor can read what another wrote and a restarted job finds its state.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises when none is configured on a cluster.  A ``local`` master runs on
    one machine, where a local folder is shared by construction, so one is
    created and set as the checkpoint folder when none is configured.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="audiencelens-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared root for one run of ``name``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:10]}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with its lineage cut there."""
    context, folder = df.sparkSession.sparkContext, shared_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()
