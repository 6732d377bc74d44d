"""Broadcast only what is measured to be small.

A lookup side is broadcast after one cheap aggregate proves its size is under
a limit; beyond it, the join falls back to Spark's shuffle join, so a catalogue
or panel that grows past the limit keeps working instead of exhausting
executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default upper bound on the estimated in-memory size of a broadcast side.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Estimated size of ``df``: string lengths plus 8 bytes per other column, per row."""
    parts = [F.lit(16)]
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + F.lit(8))
        else:
            parts.append(F.lit(8))
    row = parts[0]
    for p in parts[1:]:
        row = row + p
    total = df.select(F.sum(row.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size is at most ``max_bytes``, else ``df`` unchanged."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
