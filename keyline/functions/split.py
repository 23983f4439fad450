"""Word splitting with the line feed's rules, as column expressions.

A line splits at every single space character. Trailing spaces produce no
tokens, doubled and leading spaces produce empty tokens, an empty line is
one empty token and a line of only spaces has none. Tabs, punctuation,
carriage returns, case and Unicode form stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_words(line: Column) -> Column:
    """Array of the line's tokens."""
    trimmed = F.rtrim(line)  # removes trailing space characters only
    return (F.when(line == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))


def tokens(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token: the kept columns, ``pos`` (0-based) and ``word``."""
    keep = keep or []
    return df.select(*keep, F.posexplode(split_words(F.col(line_col))).alias("pos", "word"))
