"""Column expressions for parsing raw text fields: strict integers, comma fields and line-end cleanup.

All are built-in Spark expressions, so they stay inside whole-stage code generation and never fail on bad input
(ANSI-safe ``try_cast`` and null-returning array access).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by one or more ASCII digits and nothing else (\z: end of input, so a
# trailing newline is not accepted as it would be with $).
INTEGER_TEXT = r"^-?[0-9]+\z"

_INT_TYPES = {32: "int", 64: "bigint"}


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of the text, if present."""
    return F.regexp_replace(col(c), r"\r\z", "")


def is_integer_text(c: Column | str) -> Column:
    """True when the text, trimmed of spaces, is an optional minus and digits (range is not checked)."""
    return F.coalesce(F.trim(col(c)).rlike(INTEGER_TEXT), F.lit(False))


def strict_int(c: Column | str, bits: int = 64) -> Column:
    """Parse text trimmed of spaces as a signed integer of ``bits`` width; null when not exactly an integer or
    out of range ('12.5', 'NaN', '', '+1', '1e3' and overlong digit strings all give null)."""
    trimmed = F.trim(col(c))
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast(_INT_TYPES[bits]))


def fields(c: Column | str, sep: str = ",") -> Column:
    """Split into fields, keeping empty fields (also trailing ones)."""
    return F.split(col(c), sep, -1)


def field(arr: Column, number: int) -> Column:
    """The 1-based ``number``-th field of a split array, null when the array is shorter."""
    return F.get(arr, number - 1)


def before_first(c: Column | str, sep: str = ",") -> Column:
    """Text before the first separator, or the whole text when it holds none."""
    return F.substring_index(col(c), sep, 1)


def code_point_length(c: Column | str) -> Column:
    """Length in Unicode code points (Spark counts characters as code points, so an emoji is 1)."""
    return F.length(col(c))
