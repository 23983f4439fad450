"""Keyed aggregates: snapshots, per-record running values and changelogs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.operators.scan import Carry, Running, keyed_scan

INSERT, RETRACT, REPLACE = "+I", "-U", "+U"


def key_stats(df: DataFrame, keys: list[str], count_name: str = "cnt",
              sums: dict[str, Column] | None = None,
              maxes: dict[str, Column] | None = None,
              mins: dict[str, Column] | None = None) -> DataFrame:
    """Snapshot aggregate per key: row count, sums, maxima and minima.

    Null keys form one group; sums and extremes skip nulls (null if none).
    Partial aggregation runs before the shuffle, so hot keys cost one
    partial row per task. Integer overflow fails the job (ANSI mode).
    """
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [F.sum(c).alias(n) for n, c in (sums or {}).items()]
    aggs += [F.max(c).alias(n) for n, c in (maxes or {}).items()]
    aggs += [F.min(c).alias(n) for n, c in (mins or {}).items()]
    return df.groupBy(*keys).agg(*aggs)


def running_sum(df: DataFrame, keys: list[str], order: list[Column], block: Column,
                value: Column, name: str = "running_sum") -> DataFrame:
    """Running sum of ``value`` per key in ``order``: one output per input,
    never retracted. Null until the first non-null value. Adds ``position``."""
    return keyed_scan(df, keys, order, block, [Running(name, "sum", value)])


def running_changelog(df: DataFrame, keys: list[str], order: list[Column], block: Column | None,
                      count_name: str, sums: dict[str, Column], maxes: dict[str, Column],
                      idle_ms: int | None = None, t_ms: Column | None = None,
                      carry: Carry | None = None) -> DataFrame:
    """Changelog of a continuous ``GROUP BY`` revised on every input row.

    Per key and in ``order``, the first row of an active period emits ``+I``
    with the aggregates so far; every later row emits ``-U`` with the previous
    aggregates and ``+U`` with the new ones. With ``idle_ms``, a key idle for
    at least that long (by ``t_ms``) starts a new period from scratch and the
    old result is never retracted. Returns the key columns, ``change_no``
    (1-based among the key's changes), ``op`` and the aggregate columns.
    """
    aggs = []
    for n, c in sums.items():
        aggs += [Running(f"__new_{n}", "sum", c), Running(f"__old_{n}", "sum", c, inclusive=False)]
    for n, c in maxes.items():
        aggs += [Running(f"__new_{n}", "max", c), Running(f"__old_{n}", "max", c, inclusive=False)]
    s = keyed_scan(df, keys, order, block, aggs, idle_ms=idle_ms, t_ms=t_ms, carry=carry)
    names = list(sums) + list(maxes)

    def change(op: str, count: Column, prefix: str, change_no: Column) -> Column:
        return F.struct(change_no.alias("change_no"), F.lit(op).alias("op"),
                        count.cast("long").alias(count_name),
                        *[F.col(prefix + n).alias(n) for n in names])

    # Changes emitted by rows 1..p of a key: two per row, one less per epoch.
    last_no = 2 * F.col("position") - F.col("epoch")
    first = F.col("epoch_position") == 1
    changes = F.when(first, F.array(change(INSERT, F.col("epoch_position"), "__new_", last_no))) \
        .otherwise(F.array(change(RETRACT, F.col("epoch_position") - 1, "__old_", last_no - 1),
                           change(REPLACE, F.col("epoch_position"), "__new_", last_no)))
    return s.select(*keys, F.inline(changes))


def fold_changelog(changes: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Fold a changelog as upserts by key: each key's last change."""
    last = F.max(F.struct(F.col("change_no"), *[F.col(c) for c in cols]))
    return changes.groupBy(*keys).agg(last.alias("__l")).select(*keys, *[F.col(f"__l.{c}").alias(c) for c in cols])
