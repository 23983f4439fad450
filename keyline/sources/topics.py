"""Topic sources: captures of a topic reader's output, live or stored.

A topic row carries the reader's envelope: ``key``, ``value`` (both binary),
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``.
The same decoders work on a stored capture (batch), a folder of captures read
as a stream, or a live Kafka subscription.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, "
                "offset BIGINT, timestamp TIMESTAMP, timestampType INT")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored topic capture (Parquet) as a batch table."""
    return spark.read.parquet(path)


def read_topic_stream(spark: SparkSession, folder: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of topic captures as a stream; files are read once each."""
    reader = spark.readStream.schema(TOPIC_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest",
                      options: dict | None = None) -> DataFrame:
    """Subscribe to a Kafka topic; the stream has the same envelope columns.

    ``starting_offsets`` is the position used when the query has no
    checkpoint yet ("latest", "earliest" or a JSON offset map). Once a
    checkpoint exists, the query resumes from the positions stored there.
    Needs the Kafka connector on the cluster's class path.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def message_ms(col: str = "timestamp") -> Column:
    """The message time as epoch milliseconds."""
    return F.unix_millis(F.col(col))


def message_time_ntz(col: str = "timestamp") -> Column:
    """The message time truncated to milliseconds, as a zone-free UTC timestamp.

    Built from epoch milliseconds so the result does not depend on the
    session time zone.
    """
    return ms_to_ntz(F.unix_millis(F.col(col)))


def arrival_order() -> list[Column]:
    """Arrival order of topic messages: message time, then partition, then offset."""
    return [message_ms("timestamp"), F.col("partition"), F.col("offset")]


def ms_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds to a zone-free UTC timestamp."""
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def ntz_to_ms(c: Column) -> Column:
    """A zone-free timestamp read as UTC, to epoch milliseconds (truncated)."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
