"""Line feeds: text lines received on a socket, and two-sided key,value feeds.

Stored feeds are tables with a rising ``line_id``; live feeds come from a
socket (demo use) or from a folder of text files (the scalable form).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_LINES_SCHEMA = "line_id BIGINT, arrived_at TIMESTAMP, line STRING"
FEED_LINES_SCHEMA = "line_id BIGINT, side STRING, arrived_ms BIGINT, line STRING"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored text lines: ``line_id``, ``arrived_at``, ``line``."""
    return spark.read.parquet(path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored key,value feed lines: ``line_id``, ``side``, ``arrived_ms``, ``line``."""
    return spark.read.parquet(path)


def read_lines_stream(spark: SparkSession, folder: str, schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of stored line tables (Parquet) as a stream."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket, stamped with their arrival time.

    For demonstrations only: the socket source keeps no replayable position.
    """
    return (spark.readStream.format("socket").option("host", host)
            .option("port", port).option("includeTimestamp", True).load()
            .select(F.col("value").alias("line"), F.col("timestamp").alias("arrived_at")))
