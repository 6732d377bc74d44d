"""Scanning, validating and typing raw usage log lines.

A usage line is pipe-separated text with no header and no quoting.  The
profiling jobs read four positions: subscriber id (``mdn``), event time in epoch
milliseconds, usage duration and app id.  A line is valid when, after trailing
empty fields are dropped, enough fields remain and the time and duration are
plain signed 64-bit integers.  Invalid lines are set aside with a reason rather
than failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.functions import text


@dataclass(frozen=True)
class UsageLayout:
    """Zero-based field positions of a usage line and its separator."""

    mdn: int = 0
    event_ms: int = 11
    duration: int = 12
    app_id: int = 15
    sep: text.Separator = "|"

    @property
    def min_fields(self) -> int:
        return max(self.mdn, self.event_ms, self.duration, self.app_id) + 1


DEFAULT_LAYOUT = UsageLayout()

REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_EVENT_TIME = "bad_event_time"
REASON_BAD_DURATION = "bad_duration"


def scan_usage_log(lines: DataFrame, sep: str = "|") -> DataFrame:
    """One row per line: ``line_id, field_count, fields`` with every field kept verbatim."""
    fields = text.split_fields("line", sep)
    return lines.select(
        "line_id",
        F.size(fields).cast("int").alias("field_count"),
        fields.alias("fields"),
    )


def _detailed_reason(line: Column, layout: UsageLayout) -> Column:
    fields = text.split_fields(line, layout.sep)
    kept = text.kept_field_count(line, fields, layout.sep)
    return (
        F.when(kept < layout.min_fields, F.lit(REASON_TOO_FEW_FIELDS))
        .when(~text.is_integer_text(text.field(fields, layout.event_ms)), F.lit(REASON_BAD_EVENT_TIME))
        .when(~text.is_integer_text(text.field(fields, layout.duration)), F.lit(REASON_BAD_DURATION))
    )


@lru_cache(maxsize=None)
def is_valid_line(line: str = "line", layout: UsageLayout = DEFAULT_LAYOUT) -> Column:
    """True for a valid usage line, tested on the raw text without splitting it.

    One anchored regex accepts the common case (enough fields, time and duration
    with at most 18 significant digits).  Only lines it rejects are looked at
    again, by splitting them, to admit longer integers that still fit 64 bits.
    """
    line = F.col(line)
    if not text.is_single_character(layout.sep):
        return _detailed_reason(line, layout).isNull()
    numeric = [layout.event_ms, layout.duration]
    fast = text.min_fields_pattern(layout.min_fields, layout.sep, {i: text.SAFE_INTEGER_BODY for i in numeric})
    loose = text.min_fields_pattern(layout.min_fields, layout.sep, {i: text.ANY_INTEGER_BODY for i in numeric})
    return F.coalesce(
        line.rlike(fast) | (line.rlike(loose) & _detailed_reason(line, layout).isNull()), F.lit(False)
    )


@lru_cache(maxsize=None)
def rejection_reason(line: str = "line", layout: UsageLayout = DEFAULT_LAYOUT) -> Column:
    """NULL for a valid line, else the first failing check:
    ``too_few_fields``, ``bad_event_time`` or ``bad_duration``."""
    return F.when(~is_valid_line(line, layout), _detailed_reason(F.col(line), layout))


def classify_usage_lines(lines: DataFrame, layout: UsageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every input column plus ``reason`` (NULL for valid lines)."""
    return lines.withColumn("reason", rejection_reason("line", layout))


def validate_usage_log(lines: DataFrame, layout: UsageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Rejected lines: ``line_id, source_file, reason``; valid lines give no row."""
    return (
        classify_usage_lines(lines.select("line_id", "source_file", "line"), layout)
        .where(F.col("reason").isNotNull())
        .select("line_id", "source_file", "reason")
    )


def _typed(fields: Column, layout: UsageLayout) -> list[Column]:
    """The four fields of a valid line; the line is split once for all of them."""
    return [
        text.field(fields, layout.mdn).alias("mdn"),
        text.field(fields, layout.event_ms).try_cast("bigint").alias("event_ms"),
        text.field(fields, layout.duration).try_cast("bigint").alias("duration"),
        text.field(fields, layout.app_id).alias("app_id"),
    ]


def parse_usage_lines(
    lines: DataFrame, layout: UsageLayout = DEFAULT_LAYOUT, keep: tuple[str, ...] = ("line_id", "source_file")
) -> DataFrame:
    """Every line read once: ``keep`` columns, ``reason`` and the four fields.

    ``reason`` is NULL for valid lines; the fields mean nothing in others.
    """
    reason, fields = rejection_reason("line", layout), text.split_fields("line", layout.sep)
    split = lines.select(*keep, reason.alias("reason"), fields.alias("_fields"))
    return split.select(*keep, "reason", *_typed(F.col("_fields"), layout))


def project_usage_fields(
    lines: DataFrame,
    layout: UsageLayout = DEFAULT_LAYOUT,
    keep: tuple[str, ...] = ("line_id",),
    on_error: str = "drop",
) -> DataFrame:
    """Usage events of the valid lines: ``keep`` columns plus ``mdn, event_ms, duration, app_id``.

    ``mdn`` and ``app_id`` are the field texts verbatim (possibly empty); the
    time and duration are their integer values (``+5`` is 5).  Invalid lines
    are skipped (``on_error="drop"``, see :func:`validate_usage_log` for the
    list) or stop the job with an error naming the reason (``on_error="fail"``).
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    check = is_valid_line("line", layout)
    if on_error == "fail":
        message = F.concat(F.lit("invalid usage line: "), rejection_reason("line", layout))
        check = F.when(check, F.lit(True)).otherwise(F.raise_error(message))
    valid = lines.select(*dict.fromkeys(keep + ("line",))).where(check)
    split = valid.select(*keep, text.split_fields("line", layout.sep).alias("_fields"))
    return split.select(*keep, *_typed(F.col("_fields"), layout))
