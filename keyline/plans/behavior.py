"""Behavior ingest and the reports built on it.

The ingest types CSV messages ``user_id,item_id,behavior`` and stamps each
row with its message time (from the envelope, not the payload). Reports:
per-behavior counts, per-user activity, each user's latest row, the most
bought items, the printed insert lines, deduplication of redelivered
messages and a verbatim relay of the payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.decode import accepted, decode_behavior_csv, quarantined
from keyline.functions.text import show_value, tuple_line
from keyline.operators.aggregates import INSERT
from keyline.operators.ranking import latest_per_key, top_n
from keyline.session import new_run_dir
from keyline.sinks.writers import write_lines
from keyline.sources.topics import message_time_ntz, read_topic

INGEST_COLUMNS = ["user_id", "item_id", "behavior", "ts"]
# Relative standard error of the distinct-count sketches (2% bounds hold
# with a wide margin at this setting).
SKETCH_RSD = 0.005


def behavior_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, f"{data_dir}/behavior_messages.parquet")


def behavior_rows_of(messages: DataFrame) -> DataFrame:
    """Typed behavior rows with ``ts`` and the envelope (partition, offset).

    Tombstones and malformed messages are left out (see
    :func:`behavior_quarantine`). Works on batch tables and streams.
    """
    return accepted(decode_behavior_csv(messages)).withColumn("ts", message_time_ntz())


def behavior_quarantine(messages: DataFrame) -> DataFrame:
    return quarantined(decode_behavior_csv(messages)).select("topic", "partition", "offset", "reason", "value")


def behavior_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior_rows_of(behavior_messages(spark, data_dir))


def print_lines_of(rows: DataFrame) -> DataFrame:
    """Insert-change lines ``+I(user_id,item_id,behavior,ts)``."""
    line = tuple_line(show_value(F.col("user_id")), show_value(F.col("item_id")),
                      show_value(F.col("behavior")), show_value(F.col("ts"), ts_digits=3), prefix=INSERT)
    return rows.select("partition", "offset", line.alias("line"))


def behavior_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behavior rows stamped with the message time."""
    return behavior_rows(spark, data_dir).select(*INGEST_COLUMNS)


def behavior_print_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest's rows printed as insert changes, to a text sink."""
    lines = print_lines_of(behavior_rows(spark, data_dir))
    return write_lines(lines, ["partition", "offset"], new_run_dir(spark, "behavior_print_lines"))


def behavior_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and latest message time per behavior."""
    return behavior_rows(spark, data_dir).groupBy("behavior").agg(
        F.count(F.lit(1)).alias("cnt"), F.countDistinct("user_id").alias("users"),
        F.max("ts").alias("ts_max"))


def approx_users_per_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct users per behavior (HyperLogLog++)."""
    return behavior_rows(spark, data_dir).groupBy("behavior").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.approx_count_distinct("user_id", SKETCH_RSD).cast("double").alias("users"))


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user messages, distinct items, first and last time, and buys."""
    return behavior_rows(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.countDistinct("item_id").alias("items"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.when(F.col("behavior") == "buy", 1)).alias("buys"))


def latest_behavior_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's row with the greatest message time; ties to the earliest position."""
    rows = behavior_rows(spark, data_dir)
    return latest_per_key(rows, ["user_id"], F.col("ts"), [F.col("partition"), F.col("offset")],
                          ["item_id", "behavior", "ts"])


def top_items_by_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most bought items; ties to the smaller item id."""
    buys = (behavior_rows(spark, data_dir).where(F.col("behavior") == "buy")
            .groupBy("item_id").agg(F.count(F.lit(1)).alias("buys")))
    return top_n(buys, 10, [F.col("buys").desc(), F.col("item_id").asc()]).select("rank", "item_id", "buys")


def dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (topic, partition, offset) once; copies of a delivery dropped."""
    return behavior_messages(spark, data_dir).dropDuplicates(["topic", "partition", "offset"])


def relay_values_of(messages: DataFrame) -> DataFrame:
    """Message values as text, unchanged and without a key (null stays null)."""
    return messages.select(F.col("value").cast("string").alias("value"))


def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every behavior message value as a keyless text message."""
    return relay_values_of(behavior_messages(spark, data_dir))


# Reference SQL (DuckDB over the stored tables), used by the tests.

BEHAVIOR_ROWS_CTE = r"""
behavior_text AS (
  SELECT "partition", "offset", epoch_ms("timestamp") AS t, decode(value) AS v
  FROM behavior_messages WHERE value IS NOT NULL),
behavior_fields AS (
  SELECT *, regexp_extract(v, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$',
                           ['a', 'b', 'c']) AS f
  FROM behavior_text
  WHERE regexp_full_match(v, '("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)')),
behavior_unquoted AS (
  SELECT "partition", "offset", t,
    trim(CASE WHEN starts_with(f.a, '"') THEN replace(f.a[2:-2], '""', '"') ELSE f.a END, ' ') AS a,
    trim(CASE WHEN starts_with(f.b, '"') THEN replace(f.b[2:-2], '""', '"') ELSE f.b END, ' ') AS b,
    CASE WHEN starts_with(f.c, '"') THEN replace(f.c[2:-2], '""', '"') ELSE f.c END AS behavior
  FROM behavior_fields),
behavior_rows AS (
  SELECT "partition", "offset", CAST(a AS BIGINT) AS user_id, CAST(b AS BIGINT) AS item_id, behavior,
         make_timestamp(t * 1000) AS ts
  FROM behavior_unquoted
  WHERE regexp_full_match(a, '-?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
    AND regexp_full_match(b, '-?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL)"""

BEHAVIOR_CSV_INGEST_SQL = f"""WITH {BEHAVIOR_ROWS_CTE}
SELECT user_id, item_id, behavior, ts FROM behavior_rows"""

BEHAVIOR_COUNTS_BY_TYPE_SQL = f"""WITH {BEHAVIOR_ROWS_CTE}
SELECT behavior, count(*) AS cnt, count(DISTINCT user_id) AS users, max(ts) AS ts_max
FROM behavior_rows GROUP BY behavior"""

USER_ACTIVITY_STATS_SQL = f"""WITH {BEHAVIOR_ROWS_CTE}
SELECT user_id, count(*) AS cnt, count(DISTINCT item_id) AS items, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM behavior_rows GROUP BY user_id"""

LATEST_BEHAVIOR_PER_USER_SQL = f"""WITH {BEHAVIOR_ROWS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, "partition", "offset") AS rn
           FROM behavior_rows)
SELECT user_id, item_id, behavior, ts FROM ranked WHERE rn = 1"""

TOP_ITEMS_BY_BUYS_SQL = f"""WITH {BEHAVIOR_ROWS_CTE},
buys AS (SELECT item_id, count(*) AS buys FROM behavior_rows WHERE behavior = 'buy' GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY buys DESC, item_id) AS INTEGER) AS rank, item_id, buys
FROM buys ORDER BY buys DESC, item_id LIMIT 10"""

BEHAVIOR_PRINT_LINES_SQL = f"""WITH {BEHAVIOR_ROWS_CTE}
SELECT "partition", "offset",
       '+I(' || user_id || ',' || item_id || ',' || behavior || ',' || strftime(ts, '%Y-%m-%d %H:%M:%S.%g') || ')' AS line
FROM behavior_rows"""

DEDUPE_REDELIVERED_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", timestampType
FROM behavior_messages"""

TOPIC_RELAY_SQL = """SELECT CASE WHEN value IS NOT NULL THEN decode(value) END AS value FROM behavior_messages"""
