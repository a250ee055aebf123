"""Column-level helpers: parsing raw text and time conversions."""

from keyedflow.functions.parsing import (
    INTEGER_TEXT,
    before_first,
    code_point_length,
    drop_trailing_cr,
    field,
    fields,
    is_integer_text,
    strict_int,
)
from keyedflow.functions.time import epoch_ms, ms_to_timestamp, window_start_ms

__all__ = [
    "INTEGER_TEXT",
    "before_first",
    "code_point_length",
    "drop_trailing_cr",
    "epoch_ms",
    "field",
    "fields",
    "is_integer_text",
    "ms_to_timestamp",
    "strict_int",
    "window_start_ms",
]
