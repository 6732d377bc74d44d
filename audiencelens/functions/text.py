"""Splitting delimited text lines and checking number texts.

Input lines are split on a separator, literal or a pattern, with no quoting.  Two counts
matter: every field (Spark's ``split`` with limit -1 keeps trailing empty
fields) and the fields left after trailing empty ones are dropped, which is how
the upstream producers count them when they decide whether a line is complete.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed integer text: optional sign, ASCII digits only, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Integer body that always fits a signed 64-bit value (at most 18 significant digits).
SAFE_INTEGER_BODY = r"[+-]?0*[0-9]{1,18}"
# Integer body of any length; longer values still need a range check.
ANY_INTEGER_BODY = r"[+-]?[0-9]+"
# A plain decimal text: optional sign, digits, optional fraction.  No exponent,
# no spaces, no NaN or infinity words.
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
# Decimal body that always gives a finite 32-bit float (at most 38 integer digits).
SAFE_DECIMAL_BODY = r"[+-]?(?:0*[0-9]{1,38}(?:\.[0-9]*)?|\.[0-9]+)"
# A readable score cell: optional minus, digits, optional '.' and digits.
SCORE_TEXT = r"^-?[0-9]+(?:\.[0-9]+)?\z"


@dataclass(frozen=True)
class SeparatorPattern:
    """A separator given as a Java regular expression instead of literal text."""

    regex: str


Separator = str | SeparatorPattern


def separator_of(pattern: str) -> Separator:
    """The separator for a regular expression: literal text where it can only match one character, such as ``\\|``."""
    one = re.fullmatch(r"\\(\W)|\[([^\w\\^\[\]&])\]|([^\\.\[\]{}()*+?^$|])", pattern)
    return next(filter(None, one.groups())) if one else SeparatorPattern(pattern)


def is_single_character(sep: Separator) -> bool:
    """Whether ``sep`` is one literal character, for which there are faster ways."""
    return isinstance(sep, str) and len(sep) == 1


def separator_regex(sep: Separator) -> str:
    """Java regex that matches ``sep``, literally if it is text.

    A single non-alphanumeric character is escaped with one backslash, the form
    Java's ``String.split`` handles without running the regex engine.
    """
    if isinstance(sep, SeparatorPattern):
        return f"(?:{sep.regex})"
    if not sep:
        raise ValueError("separator must not be empty")
    if len(sep) == 1 and not sep.isalnum() and ord(sep) < 128:
        return "\\" + sep
    if "\\E" in sep:
        return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return "\\Q" + sep + "\\E"


def split_fields(line: Column | str, sep: Separator = "|") -> Column:
    """All fields of ``line``, trailing empty ones included; a blank line gives ``[""]``."""
    return F.split(_col(line), separator_regex(sep), -1)


def kept_field_count(line: Column | str, fields: Column, sep: Separator = "|") -> Column:
    """Number of fields left once trailing empty fields are dropped.

    A blank line counts as one (empty) field, a line made only of separators
    as zero, and a missing (NULL) line as zero, matching how the producers of
    these files count fields.
    """
    line = _col(line)
    if is_single_character(sep):
        stripped = F.rtrim(line, F.lit(sep))
        trailing = F.length(line) - F.length(stripped)
        return (
            F.when((F.length(stripped) == 0) & (F.length(line) > 0), F.lit(0))
            .otherwise(F.coalesce(F.size(fields) - trailing, F.lit(0)))
            .cast("int")
        )
    stripped = F.regexp_replace(line, "(?:" + separator_regex(sep) + ")+\\z", "")
    return (
        F.when((F.length(stripped) == 0) & (F.length(line) > 0), F.lit(0))
        .otherwise(F.coalesce(F.size(F.split(stripped, separator_regex(sep), -1)), F.lit(0)))
        .cast("int")
    )


def min_fields_pattern(count: int, sep: str = "|", typed: dict[int, str] | None = None) -> str:
    """Anchored regex for a line with at least ``count`` fields once trailing empties are dropped.

    ``typed`` maps zero-based positions below ``count`` to a regex their field
    must match entirely.  Only single-character separators are supported; the
    match stops as soon as the last required field is seen, so long trailing
    fields are never scanned.
    """
    if len(sep) != 1:
        raise ValueError("pattern form needs a single-character separator")
    typed = typed or {}
    s = separator_regex(sep)
    other = "[^" + ("\\" + sep if not sep.isalnum() else sep) + "]"
    parts = ["^"]
    run = 0
    for i in range(count - 1):
        if i in typed:
            if run:
                parts.append(f"(?:{other}*{s}){{{run}}}" if run > 1 else f"{other}*{s}")
                run = 0
            parts.append(f"(?:{typed[i]}){s}")
        else:
            run += 1
    if run:
        parts.append(f"(?:{other}*{s}){{{run}}}" if run > 1 else f"{other}*{s}")
    last = count - 1
    if last in typed:
        parts.append(f"(?:{typed[last]})(?:{s}|\\z)")
    else:
        # some field at or after position count-1 is non-empty
        parts.append(f"{s}*{other}")
    return "".join(parts)


def field(fields: Column, position: int) -> Column:
    """Zero-based field, or NULL when the line is too short."""
    return F.get(fields, position)


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is a signed 64-bit integer written with ASCII digits only."""
    return F.coalesce(text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull(), F.lit(False))


def parse_float32(text: Column) -> Column:
    """Nearest 32-bit float to a finite decimal text, else NULL."""
    value = text.try_cast("float")
    ok = text.rlike(DECIMAL_TEXT) & value.isNotNull() & (F.abs(value) < F.lit(float("inf")))
    return F.when(F.coalesce(ok, F.lit(False)), value)


def is_score_text(text: Column) -> Column:
    """True when a stored score cell reads as a plain decimal number."""
    return F.coalesce(text.rlike(SCORE_TEXT), F.lit(False))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
