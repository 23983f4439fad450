"""Printed forms of rows: tuple lines and changelog lines.

Values print raw, without quotes or escapes; a null prints as ``null``.
Timestamps print with a fixed number of fraction digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"


def show_value(c: Column, ts_digits: int | None = None) -> Column:
    """Text of one value: numbers in plain decimal, timestamps with ``ts_digits``
    fraction digits, null as ``null``."""
    if ts_digits is not None:
        # The zone-free value's own text; a formatter would read it in the
        # session's zone, where some times of day do not exist.
        full = c.cast("timestamp_ntz").cast("string")
        full = F.when(full.contains("."), full).otherwise(F.concat(full, F.lit(".")))
        text = F.rpad(full, 20 + ts_digits, "0") if ts_digits else F.substring(full, 1, 19)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def tuple_line(*values: Column, prefix: str | Column = "") -> Column:
    """``prefix(v1,v2,...)``; values are already text (see :func:`show_value`)."""
    head = prefix if isinstance(prefix, Column) else F.lit(prefix)
    parts = [head, F.lit("(")]
    for i, v in enumerate(values):
        if i:
            parts.append(F.lit(","))
        parts.append(v)
    parts.append(F.lit(")"))
    return F.concat(*parts)
