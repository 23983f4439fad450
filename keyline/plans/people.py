"""JSON-to-database load of person messages ``{"name", "age"}``.

The decoder is strict: a message with any field other than ``name`` and
``age`` is rejected, as is an age that is not a 32-bit integer. Accepted rows
are appended to a database table (no upsert), rejected ones go to a
quarantine with their position and reason instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyline.functions.decode import accepted, decode_person_json, quarantined
from keyline.sources.topics import read_topic

PERSON_COLUMNS = ["name", "age"]


def person_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, f"{data_dir}/person_messages.parquet")


def person_rows_of(messages: DataFrame) -> DataFrame:
    """Accepted person rows, ready to append: ``name``, ``age``."""
    return accepted(decode_person_json(messages)).select(*PERSON_COLUMNS)


def person_quarantine(messages: DataFrame) -> DataFrame:
    return quarantined(decode_person_json(messages)).select("topic", "partition", "offset", "reason", "value")


def person_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the load appends, one per accepted message (copies included)."""
    return person_rows_of(person_messages(spark, data_dir))
