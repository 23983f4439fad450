"""Latest-value join of two keyed feeds.

Every arrival on either feed emits exactly one row: its own value paired with
the other feed's latest value for the same key, or null. A match neither
consumes nor refreshes the other side, and rows are never retracted. A side's
value can expire a fixed time after it arrived; only the latest value of the
other side is looked at, even when it has expired and an older one has not.

This is an as-of join, not a SQL join: it is a keyed scan (see
:mod:`keyline.operators.scan`) carrying each side's latest value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.operators.scan import Carry, Running, keyed_scan

LEFT, RIGHT = "L", "R"


def connect_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bring two feeds together, tagging each row with its side."""
    return left.withColumn("side", F.lit(LEFT)).unionByName(
        right.withColumn("side", F.lit(RIGHT)), allowMissingColumns=True)


def _fresh(value: Column, arrived: Column, now: Column, ttl_ms: int | None) -> Column:
    if ttl_ms is None:
        return value
    return F.when(now < arrived + F.lit(ttl_ms), value)


def latest_value_join(rows: DataFrame, key: str, order: list[Column], block: Column,
                      value: Column, t_ms: Column, side_col: str = "side",
                      left_ttl_ms: int | None = None, right_ttl_ms: int | None = None,
                      carry: Carry | None = None) -> DataFrame:
    """Add ``left_val`` and ``right_val`` to every row of two connected feeds.

    ``rows`` holds both feeds with ``side_col`` set to ``L`` or ``R``;
    ``order`` is the arrival order (unique per key), ``t_ms`` the arrival time
    used for expiry: a value is expired at exactly ``arrival + ttl``.
    """
    side = F.col(side_col)
    mine = F.struct(value.alias("v"), t_ms.alias("t"))
    s = keyed_scan(rows, [key], order, block, [
        Running("__l", "last", F.when(side == LEFT, mine)),
        Running("__r", "last", F.when(side == RIGHT, mine)),
    ], carry=carry)
    left_val = F.when(side == LEFT, value).otherwise(
        _fresh(F.col("__l.v"), F.col("__l.t"), t_ms, left_ttl_ms))
    right_val = F.when(side == RIGHT, value).otherwise(
        _fresh(F.col("__r.v"), F.col("__r.t"), t_ms, right_ttl_ms))
    return (s.withColumn("left_val", left_val).withColumn("right_val", right_val)
             .drop("__l", "__r", "position", "epoch", "epoch_position"))


def latest_values(rows: DataFrame, key: str, order: Column, value: Column,
                  side_col: str = "side") -> DataFrame:
    """Final per-key state of two feeds: each side's latest value and line counts."""
    side = F.col(side_col)
    last = lambda s: F.max(F.when(side == s, F.struct(order.alias("o"), value.alias("v"))))["v"]
    return rows.groupBy(key).agg(
        last(LEFT).alias("left_val"), last(RIGHT).alias("right_val"),
        F.count(F.when(side == LEFT, 1)).alias("left_lines"),
        F.count(F.when(side == RIGHT, 1)).alias("right_lines"))


def match_summary(joined: DataFrame, side_col: str = "side") -> DataFrame:
    """How join rows matched, per side of the line that produced them."""
    lv, rv = F.col("left_val"), F.col("right_val")
    return joined.groupBy(side_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(lv.isNotNull() & rv.isNotNull(), 1)).alias("matched"),
        F.count(F.when(lv.isNull(), 1)).alias("left_missing"),
        F.count(F.when(rv.isNull(), 1)).alias("right_missing"))
