"""Parsing the raw app weight file.

Each line is ``app_id|app_name|male|female|age1|age2|age3|age4|age5`` with
optional extra fields.  Names may contain commas or any Unicode.  Weights are
raw decimal texts read as 32-bit floats; they are not normalised here.  A line
is well-formed when at least nine fields remain after trailing empty ones are
dropped and all seven weights are finite decimals.  Later lines for the same
app replace earlier ones.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.functions import text
from audiencelens.schemas import SCORES

WEIGHT_FIELDS = 9
STATUS_TOO_FEW_FIELDS = "too_few_fields"
STATUS_BAD_NUMBER = "bad_number"
STATUS_SUPERSEDED = "superseded"


def _detailed_problem(line: Column, sep: text.Separator) -> Column:
    fields = text.split_fields(line, sep)
    kept = text.kept_field_count(line, fields, sep)
    any_bad = F.lit(False)
    for i in range(len(SCORES)):
        any_bad = any_bad | text.parse_float32(text.field(fields, 2 + i)).isNull()
    return F.when(kept < WEIGHT_FIELDS, F.lit(STATUS_TOO_FEW_FIELDS)).when(any_bad, F.lit(STATUS_BAD_NUMBER))


@lru_cache(maxsize=None)
def weight_line_problem(line: str = "line", sep: text.Separator = "|") -> Column:
    """NULL for a well-formed weight line, else ``too_few_fields`` or ``bad_number``.

    A single anchored regex accepts the common case; only lines it rejects are
    split and checked field by field.
    """
    line = F.col(line)
    if not text.is_single_character(sep):
        return _detailed_problem(line, sep)
    typed = {2 + i: text.SAFE_DECIMAL_BODY for i in range(len(SCORES))}
    fast = text.min_fields_pattern(WEIGHT_FIELDS, sep, typed)
    return F.when(F.coalesce(line.rlike(fast), F.lit(False)), F.lit(None).cast("string")).otherwise(
        _detailed_problem(line, sep)
    )


def classify_weight_lines(lines: DataFrame, sep: text.Separator = "|") -> DataFrame:
    """``line_no, app_id, app_name``, seven FLOAT weights and ``problem`` (NULL when well-formed)."""
    staged = lines.select(
        "line_no", weight_line_problem("line", sep).alias("problem"), text.split_fields("line", sep).alias("f")
    )
    return staged.select(
        "line_no",
        text.field(F.col("f"), 0).alias("app_id"),
        text.field(F.col("f"), 1).alias("app_name"),
        *[text.field(F.col("f"), 2 + i).try_cast("float").alias(c) for i, c in enumerate(SCORES)],
        "problem",
    )


def _well_formed(lines: DataFrame, sep: text.Separator) -> DataFrame:
    ok = lines.where(weight_line_problem("line", sep).isNull())
    staged = ok.select("line_no", text.split_fields("line", sep).alias("f"))
    return staged.select(
        "line_no",
        text.field(F.col("f"), 0).alias("app_id"),
        text.field(F.col("f"), 1).alias("app_name"),
        *[text.field(F.col("f"), 2 + i).try_cast("float").alias(c) for i, c in enumerate(SCORES)],
    )


def scan_app_weights(lines: DataFrame, sep: text.Separator = "|") -> DataFrame:
    """One typed row per well-formed weight line, repeated app ids included."""
    return _well_formed(lines, sep)


def dedupe_app_weights(parsed: DataFrame) -> DataFrame:
    """Current weights: the well-formed line with the greatest ``line_no`` per ``app_id``."""
    latest = F.max_by(F.struct("line_no", "app_name", *SCORES), F.col("line_no")).alias("w")
    return parsed.groupBy("app_id").agg(latest).select(
        "app_id", "w.app_name", "w.line_no", *[F.col("w." + c).alias(c) for c in SCORES]
    )


def current_weights(lines: DataFrame, sep: text.Separator = "|") -> DataFrame:
    """Parse the weight file and keep each app's latest well-formed line."""
    return dedupe_app_weights(scan_app_weights(lines, sep))
