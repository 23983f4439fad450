"""Keyed running aggregates that stay parallel on hot keys.

Per-record results (running counts, running sums, changelogs, the latest
value seen so far) are prefix scans over each key's rows in arrival order.
A plain window partitioned by the key would send all rows of a key to one
task, and one key may hold a large share of all rows. Instead, the rows of a
key are cut into consecutive *blocks* (for example, one-minute slices of
message time) and the scan runs in three steps:

1. block totals: one partial aggregation per (key, block), small;
2. block offsets: an exclusive prefix over each key's block totals, a window
   over the small summary table only;
3. each (key, block) is scanned by its own task and starts from its offset.

A task therefore holds one block of one key at most, bounded by the key's
arrival rate times the block width, not by the key's total volume.

Idle retention (a key forgets its state after ``idle_ms`` without messages)
is handled at block level: with blocks of at most ``idle_ms``, two messages in
the same block are less than ``idle_ms`` apart, so only the first message of a
block can start a new active period (an *epoch*). Epochs are then numbered on
the summary table, and the aggregates restart in each epoch.

A scan can also go on where an earlier one stopped (:class:`Carry`). What it
carries over is one more block total per key, in front of all others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of blocks of message time. A hot key sends a bounded number of messages
# in it; a narrower width only makes the summary larger.
BLOCK_MS = 1_000
# A key with more rows than this is crowded. At most MOST_CROWDED keys are, the
# largest, so that their list stays small however many rows there are.
CROWDED_ROWS = 1 << 14
MOST_CROWDED = 1 << 16
KINDS = ("count", "sum", "max", "min", "last")


@dataclass(frozen=True)
class Running:
    """One running aggregate of a scan.

    kind ``count`` counts rows (or non-null ``expr`` when given), ``sum``,
    ``max`` and ``min`` skip nulls and are null until a non-null value is
    seen, and ``last`` is the value of ``expr`` on the latest row (by the scan
    order) where it is not null. ``inclusive=False`` excludes the current row.
    """

    name: str
    kind: str
    expr: Column | None = None
    inclusive: bool = True

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")
        if self.kind != "count" and self.expr is None:
            raise ValueError(f"running {self.kind} needs an expression")


@dataclass
class Carry:
    """What a scan leaves per key for a later scan over the rows that follow.

    ``before`` is the ``after`` of the scan over the preceding rows, or none.
    The scan sets ``after``, one row per key of either.
    """

    before: DataFrame | None = None
    after: DataFrame | None = None


def granule(c: Column, width: int) -> Column:
    """Exact floor division of a long column by ``width`` (also below zero)."""
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("long")


def split_crowded(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """The rows of all other keys, and those of crowded keys (none if no key is).

    Reads ``rows`` once to count them, and again for each part.
    """
    crowded = (rows.groupBy(F.struct(*keys).alias("__k")).count().where(F.col("count") > CROWDED_ROWS)
               .orderBy(F.desc("count")).limit(MOST_CROWDED).select("__k").checkpoint())
    if crowded.isEmpty():
        return rows, None
    keyed = rows.withColumn("__k", F.struct(*keys))
    return tuple(keyed.join(F.broadcast(crowded), "__k", how).drop("__k") for how in ("left_anti", "left_semi"))


def _tmp(i: int, part: str) -> str:
    return f"__r{i}_{part}"


def _row_value(a: Running, i: int) -> Column:
    """Per-row input of an aggregate, before any window."""
    if a.kind == "count":
        return F.lit(1) if a.expr is None else F.when(a.expr.isNotNull(), F.lit(1))
    if a.kind == "last":
        return F.when(a.expr.isNotNull(), F.struct(F.col("__o").alias("o"), a.expr.alias("v")))
    return a.expr


def _total(a: Running, c: Column) -> Column:
    """Aggregate of row inputs (also used to combine block totals)."""
    if a.kind in ("count", "sum"):
        return F.sum(c)
    if a.kind == "min":
        return F.min(c)
    return F.max(c)  # max and last


def _combine(a: Running, offset: Column, local: Column) -> Column:
    if a.kind == "count":
        return F.coalesce(offset, F.lit(0)) + F.coalesce(local, F.lit(0))
    if a.kind == "sum":
        return F.when(offset.isNull() & local.isNull(), F.lit(None)) \
                .otherwise(F.coalesce(offset, F.lit(0)) + F.coalesce(local, F.lit(0)))
    if a.kind == "min":
        return F.least(offset, local)
    return F.greatest(offset, local)


def block_summary(df: DataFrame, keys: list[str], block: Column,
                  aggs: list[Running] = (), order: list[Column] | None = None,
                  idle_ms: int | None = None, t_ms: Column | None = None) -> DataFrame:
    """Per (key, block) totals with block offsets and epoch numbers.

    Returns one row per non-empty block with ``__k`` (the key as a struct, so
    null keys form one group), ``__b``, ``__n`` (rows), ``epoch`` (1-based),
    ``__pos_off`` (rows of the key before the block), ``__epos_off`` (rows of
    the epoch before the block), ``__tmin``/``__tmax`` when ``t_ms`` is given,
    and for each aggregate its block total and its offset within the epoch.
    """
    d = _prepare(df, keys, block, order, idle_ms, t_ms)
    return _summary(d, aggs, idle_ms, t_ms is not None)


def _prepare(df, keys, block, order, idle_ms, t_ms):
    d = df.withColumn("__k", F.struct(*[F.col(k) for k in keys]))
    if t_ms is not None:
        d = d.withColumn("__t", t_ms)
    if idle_ms is not None:
        if t_ms is None:
            raise ValueError("idle retention needs the arrival time t_ms")
        block = granule(F.col("__t"), idle_ms) if block is None else block
    d = d.withColumn("__b", block)
    if order is not None:
        # Materialise the order once, so every window below shares one sort.
        for i, o in enumerate(order):
            d = d.withColumn(f"__s{i}", o)
        d = d.withColumn("__o", F.struct(*[F.col(f"__s{i}") for i in range(len(order))]))
    return d


def _carry_on(s: DataFrame, aggs, before: DataFrame | None, with_t: bool) -> DataFrame:
    """Put a block for the rows of earlier scans in front of each key's blocks:
    the last epoch's totals, and how many rows and epochs came before it."""
    s = s.withColumn("__rows0", F.lit(0).cast("long")).withColumn("__epoch0", F.lit(0).cast("long"))
    if before is None:
        return s
    times = [F.col("__tmax").alias("__tmin"), "__tmax"] if with_t else []
    return s.unionByName(before.select(
        "__k", F.lit(None).cast(s.schema["__b"].dataType).alias("__b"), "__n", *times, *[_tmp(i, "tot") for i in range(len(aggs))],
        (F.col("__rows") - F.col("__n")).alias("__rows0"), (F.col("epoch") - 1).alias("__epoch0")))


def _left_over(s: DataFrame, aggs, with_t: bool) -> DataFrame:
    """Per key: all rows and epochs so far, and the totals of the last epoch."""
    outs = [F.sum("__n").cast("long").alias("__n"), F.max(F.col("__pos_off") + F.col("__n")).cast("long").alias("__rows")]
    outs += [F.max("__tmax").alias("__tmax")] if with_t else []
    for i, a in enumerate(aggs):
        outs.append(_total(a, F.col(_tmp(i, "tot"))).alias(_tmp(i, "tot")))
    epochs = s.groupBy("__k", "epoch").agg(*outs)
    last = F.max_by(F.struct(*[c for c in epochs.columns if c != "__k"]), "epoch")
    return epochs.groupBy("__k").agg(last.alias("__last")).select("__k", "__last.*")


def _summary(d: DataFrame, aggs, idle_ms, with_t: bool, carry: Carry | None = None) -> DataFrame:
    totals = [F.count(F.lit(1)).alias("__n")]
    if with_t:
        totals += [F.min("__t").alias("__tmin"), F.max("__t").alias("__tmax")]
    for i, a in enumerate(aggs):
        totals.append(_total(a, _row_value(a, i)).alias(_tmp(i, "tot")))
    s = d.groupBy("__k", "__b").agg(*totals)
    if carry is not None:
        s = _carry_on(s, aggs, carry.before, with_t)

    wk = Window.partitionBy("__k").orderBy("__b")
    before_k = wk.rowsBetween(Window.unboundedPreceding, -1)
    if idle_ms is not None:
        gap = F.col("__tmin") - F.lag("__tmax").over(wk)
        start = F.when(gap.isNull() | (gap >= F.lit(idle_ms)), F.lit(1)).otherwise(F.lit(0))
        s = s.withColumn("__start", start)
        s = s.withColumn("epoch", F.sum("__start").over(wk.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
        we = Window.partitionBy("__k", "epoch").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    else:
        s = s.withColumn("epoch", F.lit(1).cast("long"))
        we = before_k
    s = (s.withColumn("__pos_off", F.coalesce(F.sum("__n").over(before_k), F.lit(0)).cast("long"))
          .withColumn("__epos_off", F.coalesce(F.sum("__n").over(we), F.lit(0)).cast("long")))
    for i, a in enumerate(aggs):
        s = s.withColumn(_tmp(i, "off"), _total(a, F.col(_tmp(i, "tot"))).over(we))
    if carry is not None:
        whole = Window.partitionBy("__k")
        s = (s.withColumn("__pos_off", F.col("__pos_off") + F.max("__rows0").over(whole))
              .withColumn("epoch", F.col("epoch") + F.max("__epoch0").over(whole)))
        carry.after = _left_over(s, aggs, with_t)
    return s


def keyed_scan(df: DataFrame, keys: list[str], order: list[Column], block: Column | None,
               aggs: list[Running], idle_ms: int | None = None,
               t_ms: Column | None = None, carry: Carry | None = None) -> DataFrame:
    """Add running aggregates over each key's rows in ``order``.

    ``order`` must be ascending and unique within a key up to identical
    rows. Neither ``block`` nor ``t_ms`` may decrease along ``order`` within a
    key. With ``idle_ms``, a block must span less than that; by default blocks
    are then ``idle_ms`` slices of ``t_ms``. With ``carry``, the scan
    goes on from an earlier one over rows that all come before these.

    Adds ``position`` (1-based within the key), ``epoch`` (1-based active
    period; always 1 without retention), ``epoch_position`` and one column
    per aggregate, restarted in each epoch.
    """
    if block is None and idle_ms is None:
        block = F.lit(0).cast("long")
    d = _prepare(df, keys, block, order, idle_ms, t_ms)
    s = _summary(d, aggs, idle_ms, t_ms is not None, carry)
    offsets = s.select("__k", "__b", "epoch", "__pos_off", "__epos_off",
                       *[_tmp(i, "off") for i in range(len(aggs))])
    j = d.join(offsets, on=["__k", "__b"], how="inner")

    wl = Window.partitionBy("__k", "__b").orderBy(*[F.col(f"__s{i}") for i in range(len(order))])
    incl = wl.rowsBetween(Window.unboundedPreceding, 0)
    excl = wl.rowsBetween(Window.unboundedPreceding, -1)
    rn = F.row_number().over(wl)
    out = (j.withColumn("position", F.col("__pos_off") + rn)
            .withColumn("epoch_position", F.col("__epos_off") + rn))
    for i, a in enumerate(aggs):
        frame = incl if a.inclusive else excl
        local = _total(a, _row_value(a, i)).over(frame)
        val = _combine(a, F.col(_tmp(i, "off")), local)
        if a.kind == "last":
            val = val["v"]
        out = out.withColumn(a.name, val)
    drop = ["__k", "__b", "__pos_off", "__epos_off", "__o", "__t"] + \
        [_tmp(i, "off") for i in range(len(aggs))] + [f"__s{i}" for i in range(len(order))]
    return out.drop(*[c for c in drop if c in out.columns])
