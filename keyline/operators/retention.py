"""Idle retention: a key's state lives while messages keep arriving.

A key's message starts a new active period (an epoch) when it is the key's
first or arrives at least ``idle_ms`` after the key's previous message. All
functions here work on the block summary of :mod:`keyline.operators.scan`,
so they never gather a key's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators.scan import Running, block_summary, _tmp
from keyline.sources.topics import ms_to_ntz

FIVE_MINUTES_MS = 300_000


def _keys_out(keys: list[str]) -> list[Column]:
    return [F.col(f"__k.{k}").alias(k) for k in keys]


def idle_epochs(df: DataFrame, keys: list[str], t_ms: Column,
                idle_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """One row per (key, epoch): ``epoch`` (1-based), ``first_ts``, ``last_ts``
    (zone-free UTC) and ``cnt`` messages."""
    s = block_summary(df, keys, None, [], idle_ms=idle_ms, t_ms=t_ms)
    return (s.groupBy("__k", "epoch")
             .agg(F.min("__tmin").alias("__first"), F.max("__tmax").alias("__last"),
                  F.sum("__n").cast("long").alias("cnt"))
             .select(*_keys_out(keys), "epoch", ms_to_ntz(F.col("__first")).alias("first_ts"),
                     ms_to_ntz(F.col("__last")).alias("last_ts"), "cnt"))


def last_epoch_aggregates(df: DataFrame, keys: list[str], t_ms: Column, aggs: list[Running],
                          idle_ms: int = FIVE_MINUTES_MS, order: list[Column] | None = None,
                          count_name: str = "cnt") -> DataFrame:
    """Aggregates over each key's last active period only.

    ``aggs`` are combined over the blocks of the last epoch (``count``,
    ``sum``, ``max``, ``min`` or ``last``; ``last`` needs ``order``).
    """
    s = block_summary(df, keys, None, aggs, order=order, idle_ms=idle_ms, t_ms=t_ms)
    last = F.max("epoch").over(Window.partitionBy("__k"))
    s = s.withColumn("__last", last).where(F.col("epoch") == F.col("__last"))
    outs = [F.sum("__n").cast("long").alias(count_name)]
    for i, a in enumerate(aggs):
        tot = F.col(_tmp(i, "tot"))
        if a.kind in ("count", "sum"):
            outs.append(F.sum(tot).alias(a.name))
        elif a.kind == "min":
            outs.append(F.min(tot).alias(a.name))
        elif a.kind == "max":
            outs.append(F.max(tot).alias(a.name))
        else:
            outs.append(F.max(tot)["v"].alias(a.name))
    return s.groupBy("__k").agg(*outs).select(*_keys_out(keys), count_name, *[a.name for a in aggs])
