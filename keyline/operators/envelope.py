"""Operators on the topic envelope: copies, read positions and late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.operators.scan import Running, granule, keyed_scan

MESSAGE_ID = ["topic", "partition", "offset"]
# Block width of per-partition scans, in offsets.
BLOCK_OFFSETS = 1 << 14


def drop_copies(messages: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once: redelivered copies are identical rows."""
    return messages.dropDuplicates(MESSAGE_ID)


def partition_positions(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct offsets, first, last and next offset, copies.

    The distinct count is exact; Spark plans it as two aggregations, the
    first by (topic, partition, offset), so a large partition spreads over
    many tasks.
    """
    return (messages.groupBy("topic", "partition").agg(
                F.countDistinct("offset").alias("messages"),
                F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                F.count(F.lit(1)).alias("__rows"))
            .withColumn("next_offset", F.col("last_offset") + 1)
            .withColumn("copies", F.col("__rows") - F.col("messages"))
            .select("topic", "partition", "messages", "first_offset", "last_offset", "next_offset", "copies"))


def late_messages(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages whose time is older than one already seen
    at a lower offset, and the greatest such lateness in milliseconds.

    A running maximum of message time along offsets, computed as a block scan
    so a large partition is not read by one task.
    """
    once = drop_copies(messages.select(*MESSAGE_ID, F.unix_millis("timestamp").alias("t")))
    s = keyed_scan(once, ["topic", "partition"], [F.col("offset")], granule(F.col("offset"), BLOCK_OFFSETS),
                   [Running("__seen", "max", F.col("t"), inclusive=False)])
    lateness = F.when(F.col("t") < F.col("__seen"), F.col("__seen") - F.col("t"))
    return (s.withColumn("__late", lateness).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.count("__late").alias("late"),
        F.max("__late").alias("max_lateness_ms")))
