"""Latest row per key: the final winner, its changelog, and the full ranking.

"Latest" means the greatest value of a ranking expression (for example a
score's own time), not the last to arrive. Ties keep the incumbent, i.e. the
earliest arrival wins, and a null rank value loses to any number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators.aggregates import INSERT, REPLACE, RETRACT
from keyline.operators.scan import Carry, Running, keyed_scan, split_crowded


def _neg(c: Column) -> Column:
    # Order-reversing without overflow: ~x == -x - 1.
    return F.bitwise_not(c)


def winner_key(rank: Column, order: list[Column]) -> Column:
    """Struct whose maximum is the winner: a non-null rank first, then the
    greatest rank, then the earliest position in ``order``."""
    return F.struct(rank.isNotNull().alias("has"), rank.alias("r"),
                    *[_neg(o).alias(f"o{i}") for i, o in enumerate(order)])


def latest_per_key(df: DataFrame, keys: list[str], rank: Column, order: list[Column],
                   payload: list[str]) -> DataFrame:
    """Each key's winning row (see :func:`winner_key`), with ``payload`` columns.

    One aggregation with partial aggregation before the shuffle, so a hot
    key costs one partial row per task.
    """
    best = F.max(F.struct(winner_key(rank, order).alias("w"),
                          *[F.col(c).alias(c) for c in payload]))
    return df.groupBy(*keys).agg(best.alias("__best")).select(
        *keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def rank_desc(df: DataFrame, keys: list[str], rank: Column, order: list[Column],
              rank_block_width: int, order_block: Column, name: str = "rn") -> DataFrame:
    """Number each key's rows 1, 2, 3 by descending ``rank`` (nulls after every
    number), ties in ``order``; runs as a block scan so hot keys stay parallel.

    Blocks are slices of the rank value (``rank_block_width`` wide); rows with
    a null rank are sliced by ``order_block``.
    """
    has = rank.isNull()
    scan_order = [has, F.coalesce(_neg(rank), F.lit(0)), *order]
    rank_slice = F.call_function("div", rank, F.lit(rank_block_width))
    block = F.struct(has.alias("n"),
                     F.when(has, order_block).otherwise(_neg(rank_slice)).alias("b"))
    return keyed_scan(df, keys, scan_order, block, []).withColumnRenamed("position", name) \
        .drop("epoch", "epoch_position")


def top1_changelog(df: DataFrame, keys: list[str], rank: Column, order: list[Column],
                   block: Column, payload: list[str],
                   idle_ms: int | None = None, t_ms: Column | None = None,
                   carry: tuple[Carry, Carry] | None = None) -> DataFrame:
    """Changelog of each key's winner, emitted only when the winner changes.

    The first row of an active period emits ``+I``; a later row that beats the
    winner (greater rank, or a non-null rank over a null one) emits ``-U``
    with the old winner's payload, then ``+U`` with its own; other rows emit
    nothing. With ``idle_ms`` a key idle that long starts over. ``carry`` holds what
    either scan carries over between calls on consecutive rows. Rows without a
    ``block`` are left out. Returns ``keys``, ``change_no`` (1-based among the key's
    changes), ``op`` and ``payload``.

    Without ``carry``, only crowded keys are scanned in blocks. All rows of any
    other key fit one task, which needs a single shuffle and no block totals.
    """
    if carry is not None:
        return _changes_by_block(df, keys, rank, order, block, payload, idle_ms, t_ms, carry)
    places = [f"__o{i}" for i in range(len(order))]
    # Written once, since counting the keys' rows and each kind of scan read them.
    rows = df.where(block.isNotNull()).select(
        *keys, *payload, rank.alias("__rank"), *[o.alias(p) for o, p in zip(order, places)], block.alias("__block"),
        *([] if idle_ms is None else [t_ms.alias("__ms")])).checkpoint()
    rest, crowded = split_crowded(rows, keys)
    changes = _changes_by_key(rest, keys, places, payload, idle_ms)
    if crowded is None:
        return changes
    return changes.unionByName(_changes_by_block(
        crowded, keys, F.col("__rank"), [F.col(p) for p in places], F.col("__block"), payload,
        idle_ms=idle_ms, t_ms=None if idle_ms is None else F.col("__ms")))


def _changes_by_key(rows: DataFrame, keys: list[str], places: list[str], payload: list[str],
                    idle_ms: int | None) -> DataFrame:
    """The changelog of keys whose rows fit one task."""
    in_order = Window.partitionBy(*keys).orderBy(*places)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    first, period = F.row_number().over(in_order) == 1, F.lit(1)
    if idle_ms is not None:
        first = first | (F.col("__ms") - F.lag("__ms").over(in_order) >= idle_ms)
        period = F.sum(F.col("__first").cast("int")).over(so_far)
    # The greatest rank of the latest period so far, which is the row's own unless it starts one.
    best = F.max(F.struct(F.col("__period"), F.col("__rank"))).over(earlier)
    rank, old_rank = F.col("__rank"), F.col("__best.__rank")
    beats = rank.isNotNull() & (old_rank.isNull() | (rank > old_rank))
    emit = (rows.withColumn("__first", first).withColumn("__period", period).withColumn("__best", best)
            .where(F.col("__first") | beats))
    # The winner that a row replaces is the one emitted before it.
    return _changes(emit.withColumn("__old", F.lag(F.struct(*payload)).over(in_order))
                    .withColumn("__chg", F.sum(_changes_per_row()).over(so_far)), keys, payload)


def _changes_by_block(df: DataFrame, keys: list[str], rank: Column, order: list[Column],
                      block: Column, payload: list[str],
                      idle_ms: int | None = None, t_ms: Column | None = None,
                      carry: tuple[Carry, Carry] | None = None) -> DataFrame:
    """The changelog as two block scans, for keys of any size."""
    w = F.struct(winner_key(rank, order).alias("w"), *[F.col(c).alias(c) for c in payload])
    s = keyed_scan(df, keys, order, block, [Running("__old", "max", w, inclusive=False)],
                   idle_ms=idle_ms, t_ms=t_ms, carry=carry and carry[0])
    first = F.col("epoch_position") == 1
    old_has = F.col("__old.w.has")
    beats = rank.isNotNull() & (~old_has | (rank > F.col("__old.w.r")))
    # Written once, since numbering the changes reads them twice.
    places = [f"__o{i}" for i in range(len(order))]
    emit = s.where(first | beats).select(
        *keys, *payload, "__old", first.alias("__first"), *[o.alias(p) for o, p in zip(order, places)], block.alias("__block")).checkpoint()
    e = keyed_scan(emit, keys, [F.col(p) for p in places], F.col("__block"),
                   [Running("__chg", "sum", _changes_per_row())], carry=carry and carry[1])
    return _changes(e, keys, payload)


def _changes_per_row() -> Column:
    """Changes per emitting row: one for a new period, two for a replacement."""
    return F.when(F.col("__first"), F.lit(1)).otherwise(F.lit(2))


def _changes(emit: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Emitting rows as changes, up to number ``__chg`` of their key."""
    def change(op: str, no: Column, src: str | None) -> Column:
        vals = [(F.col(f"__old.{c}") if src else F.col(c)).alias(c) for c in payload]
        return F.struct(no.cast("long").alias("change_no"), F.lit(op).alias("op"), *vals)

    changes = F.when(F.col("__first"), F.array(change(INSERT, F.col("__chg"), None))) \
        .otherwise(F.array(change(RETRACT, F.col("__chg") - 1, "old"), change(REPLACE, F.col("__chg"), None)))
    return emit.select(*keys, F.inline(changes))


def top_n(df: DataFrame, n: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    Each task keeps its own first ``n`` rows before the single merge, so only
    ``n`` rows per task cross the network.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_key(df: DataFrame, keys: list[str], n: int, order: list[Column], spread: Column,
                  rank_name: str = "rank") -> DataFrame:
    """Each key's first ``n`` rows by ``order`` with a 1-based rank.

    A key's rows are first ranked in slices by the hash of ``spread``, so a hot
    key never has all its rows in one task; only ``n`` rows a slice go on.
    """
    def ranked(rows: DataFrame, by: list) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return rows.withColumn(rank_name, place).where(F.col(rank_name) <= n)

    return ranked(ranked(df, [*keys, F.pmod(F.xxhash64(spread), F.lit(64))]).drop(rank_name), keys)
