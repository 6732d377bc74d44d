"""Versioned tables: immutable snapshot folders plus an append-only ledger.

Plain Parquet or text folders cannot be rewritten safely while they are read,
and overwriting deletes the previous output before the new one exists.  A
versioned table instead writes every new state to a fresh folder and, only
after Spark has committed it, appends one row to ``<root>/_ledger``.  Readers
take the highest committed version, so a job stopped part-way leaves the
previous version current, and a rerun simply commits a newer one.  Nothing is
deleted, except by a writer that asks to drop what it wrote and replaced itself.  One writer per table is assumed.

Ledger rows are ``version, path, tag, committed_at``.  ``tag`` names the batch
that produced a version, which lets batch jobs skip finished batches on restart.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("tag", T.StringType(), True),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


class VersionedTable:
    """A table at ``root`` published as numbered snapshots in Parquet or text."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._entries: list[dict] | None = None
        self._written: list[str] = []

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/_ledger"

    def ledger(self) -> list[dict]:
        """Committed versions in ascending order (a handful of small rows).

        Read once per instance; this instance's own commits are added as they
        happen (one writer per table).
        """
        if self._entries is None:
            try:
                rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path).orderBy("version").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._entries = [r.asDict() for r in rows]
        return list(self._entries)

    def latest(self) -> dict | None:
        entries = self.ledger()
        return entries[-1] if entries else None

    def committed_tags(self) -> set[str]:
        return {e["tag"] for e in self.ledger() if e["tag"] is not None}

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        """The current snapshot, or None when nothing has been committed."""
        head = self.latest()
        if head is None:
            return None
        reader = self.spark.read
        if schema is not None and self.fmt != "text":
            reader = reader.schema(schema)
        return reader.format(self.fmt).load(head["path"])

    def write(self, df: DataFrame, tag: str | None = None, options: dict | None = None) -> str:
        """Write ``df`` as a new snapshot folder, then record it in the ledger."""
        head = self.latest()
        version = (head["version"] if head else 0) + 1
        path = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        df.write.format(self.fmt).options(**(options or {})).save(path)
        self._append_ledger(version, path, tag)
        self._written.append(path)
        return path

    def drop_replaced(self) -> None:
        """Delete the snapshots that this object wrote itself and has since replaced."""
        *replaced, current = self._written
        for path in replaced:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._written = [current]

    def _append_ledger(self, version: int, path: str, tag: str | None) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(version, path, tag, now)], LEDGER_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.ledger_path)
        if self._entries is not None:
            self._entries.append({"version": version, "path": path, "tag": tag, "committed_at": now})
