"""Results of daily batches as plain Parquet, divided by batch.

Each run writes all of its batches with one Spark job into a folder of its own,
``<root>/run=<time>/batch=<day>``.  A run counts once Spark has marked the folder
as finished, so a run that was stopped leaves nothing that readers see, and the
next one does its batches again.  A batch that several runs wrote is the one of
the last of them.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH = "batch"
_RUN = "run"
# Spark's folder name for rows whose batch is NULL or empty; they belong to no batch.
_NO_NAME = "__HIVE_DEFAULT_PARTITION__"


def write_batches(rows: DataFrame, root: str, *parts: str) -> None:
    """Write ``rows``, which name their ``batch``, as one finished run; the columns ``parts`` divide each batch further."""
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    rows.hint("rebalance", BATCH, *parts).write.partitionBy(BATCH, *parts).parquet(f"{root}/{_RUN}={run}")


def _found(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def _folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each batch, by its name, of the last finished run that wrote it."""
    finished = {mark.removesuffix("/_SUCCESS") for mark in _found(spark, f"{root}/{_RUN}=*/_SUCCESS")}
    last = {}
    for folder in _found(spark, f"{root}/{_RUN}=*/{BATCH}=*"):
        run, _, batch = folder.rpartition(f"/{BATCH}=")
        if run in finished and batch != _NO_NAME:
            last[unquote(batch)] = folder
    return last


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` and ``batch`` of every finished batch; empty before the first run.

    Folder names tell which run wrote a batch last, so no rows are read to find out.
    """
    folders = _folders(spark, root)
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType()), T.StructField(_RUN, T.StringType())])
    if not folders:
        return spark.createDataFrame([], full).drop(_RUN)
    return spark.read.schema(full).option("basePath", root).parquet(*folders.values()).drop(_RUN)


def newest_batch(spark: SparkSession, root: str) -> str | None:
    """The greatest finished batch, which may still have grown since it was written."""
    return max(_folders(spark, root), default=None)
