"""Reproducible shuffle of a corpus into shards of equal row counts.

Rows get global numbers, a keyed permutation maps each number to a place in
the shuffled corpus, and the place gives shard and slot by division. Where a
row goes can be computed from its number, the row count and the seed alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
ROUNDS = 6
# The permuted square has at most 2 * sqrt(n) + 1 places outside the n rows. A
# walk through places outside is therefore over after 40 steps for n <= 361
# always, and for larger n but with a chance below 1e-36.
WALK = 40


def permuted(number: Column, count: Column, seed: int) -> Column:
    """The place in ``[0, count)`` of each number in ``[0, count)``.

    A Feistel network permutes a square of at least ``count`` places; numbers
    that land outside the range walk on along their cycle until they are in it.
    """
    side = F.ceil(F.sqrt(count.cast("double"))).cast("bigint")
    side = side + (side * side < count).cast("bigint")

    def once(place: Column) -> Column:
        halves = F.struct(F.call_function("div", place, side).alias("l"), (place % side).alias("r"))
        return F.aggregate(
            F.array(*[F.lit(seed * ROUNDS + i) for i in range(ROUNDS)]), halves,
            lambda h, key: F.struct(h["r"].alias("l"), ((h["l"] + F.pmod(F.xxhash64(key, h["r"]), side)) % side).alias("r")),
            lambda h: h["l"] * side + h["r"])

    return F.aggregate(F.sequence(F.lit(2), F.lit(WALK)), once(number),
                       lambda p, _: F.when(p < count, p).otherwise(once(p)))


def shuffle_into_shards(rows: DataFrame, order_by: list[str], shards: int = 16, seed: int = 7) -> DataFrame:
    """Rows with their ``shard`` and gapless ``slot`` in it.

    Shard sizes differ by one row at most. ``order_by`` names the columns that
    number the rows, a unique key first. The numbering goes bucket by bucket
    of the first column's hash, so no task sorts more than its buckets. Rows
    that are equal in all of ``order_by`` take neighbouring numbers in any
    order. Nulls are numbered like any value. Columns named ``shard`` and
    ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    bucket = F.pmod(F.xxhash64(F.col(order_by[0])), F.lit(BUCKETS)).alias("__bucket")
    sizes = rows.select(bucket).groupBy("__bucket").agg(F.count(F.lit(1)).alias("n"))
    every = Window.orderBy("__bucket")  # one row for each of at most BUCKETS buckets
    offsets = sizes.select("__bucket", (F.sum("n").over(every) - F.col("n")).alias("__before"),
                           F.sum("n").over(Window.partitionBy()).alias("__count"))
    in_bucket = F.row_number().over(Window.partitionBy("__bucket").orderBy(*order_by))
    numbered = (rows.select("*", bucket).withColumn("__number", in_bucket - 1)
                .join(F.broadcast(offsets), "__bucket")
                .withColumn("__place", permuted(F.col("__before") + F.col("__number"), F.col("__count"), seed)))
    return numbered.select(*[F.col(c) for c in rows.columns], (F.col("__place") % shards).cast("int").alias("shard"),
                           F.call_function("div", F.col("__place"), F.lit(shards)).alias("slot"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows that have a shard and slot, one folder per shard, each file
    holding a range of slots in order."""
    (rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
