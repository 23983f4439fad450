"""Jobs over all four topic captures: read positions, late messages and
the decoders' quarantine report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.decode import (decode_behavior_csv, decode_key_value, decode_metric_json,
                                      decode_person_json, decode_score_json, quarantined)
from keyline.operators.envelope import late_messages, partition_positions
from keyline.sources.lines import read_feed_lines
from keyline.sources.topics import read_topic

TOPIC_TABLES = ["behavior_messages", "score_messages", "metric_messages", "person_messages"]
ENVELOPE = ["topic", "partition", "offset", "timestamp"]


def all_topics(spark: SparkSession, data_dir: str, columns: list[str] = ENVELOPE) -> DataFrame:
    """The four topic captures as one table of envelope columns."""
    parts = [read_topic(spark, f"{data_dir}/{t}.parquet").select(*columns) for t in TOPIC_TABLES]
    return reduce(DataFrame.unionByName, parts)


def partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read positions per topic partition, for resuming after a stop."""
    return partition_positions(all_topics(spark, data_dir))


def late_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages older than one already seen at a lower offset, per topic partition."""
    return late_messages(all_topics(spark, data_dir))


def rejected_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of every decoder: source, position and reason."""
    topic = lambda t: read_topic(spark, f"{data_dir}/{t}.parquet")
    pos = [F.col("partition").cast("long").alias("partition"), F.col("offset").alias("position"), "reason"]
    parts = [
        quarantined(decode_behavior_csv(topic("behavior_messages")), F.col("topic")).select("source", *pos),
        quarantined(decode_score_json(topic("score_messages")), F.col("topic")).select("source", *pos),
        quarantined(decode_metric_json(topic("metric_messages")), F.col("topic")).select("source", *pos),
        quarantined(decode_person_json(topic("person_messages")), F.col("topic")).select("source", *pos),
        quarantined(decode_key_value(read_feed_lines(spark, f"{data_dir}/feed_lines.parquet")), "feed_lines")
        .select("source", F.lit(None).cast("long").alias("partition"), F.col("line_id").alias("position"), "reason"),
    ]
    return reduce(DataFrame.unionByName, parts)


def decode_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected inputs counted by source and reason."""
    return rejected_inputs(spark, data_dir).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB over the stored tables), used by the tests.

_ALL_TOPICS = " UNION ALL ".join(
    f'SELECT topic, "partition", "offset", epoch_ms("timestamp") AS t FROM {t}' for t in TOPIC_TABLES)

PARTITION_OFFSETS_SQL = f"""WITH m AS ({_ALL_TOPICS})
SELECT topic, "partition", count(DISTINCT "offset") AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") + 1 AS next_offset,
       count(*) - count(DISTINCT "offset") AS copies
FROM m GROUP BY topic, "partition\""""

LATE_MESSAGE_COUNTS_SQL = f"""WITH m AS (SELECT DISTINCT * FROM ({_ALL_TOPICS})),
seen AS (SELECT *, max(t) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM m)
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE t < prev) AS late,
       max(prev - t) FILTER (WHERE t < prev) AS max_lateness_ms
FROM seen GROUP BY topic, "partition\""""
