"""Small builders for invented test rows and result comparison."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from audiencelens.schemas import USAGE_LINES_SCHEMA


def usage_line(mdn: str, event_ms, duration, app_id: str, tail: str | None = "x") -> str:
    """A 17- or 18-field usage line with only the four read fields filled (made up for tests)."""
    fields = [mdn] + [""] * 10 + [str(event_ms), str(duration), "", "", app_id]
    if tail is not None:
        fields.append(tail)
    return "|".join(fields)


def usage_frame(spark: SparkSession, lines: list[str], arrived: dt.datetime | None = None) -> DataFrame:
    arrived = arrived or dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    rows = [(i, f"gw001-{i:04d}.dat", arrived, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, USAGE_LINES_SCHEMA)


def weight_frame(spark: SparkSession, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no bigint, line string")


def norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df: DataFrame) -> list[str]:
    return sorted(repr(tuple(norm(x) for x in r)) for r in df.collect())
