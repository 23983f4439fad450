"""Group-stats jobs over metric messages ``{"key1", "val1", "val2"}``.

The job keeps, per ``key1``, the message count, the integer sum of ``val1``
and the latest ``val2``. It is offered at every emission level: the final
table, a changelog revised on every message (with or without five-minute
idle retention), a running sum, the idle periods themselves, and printed
changelog lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.decode import accepted, decode_metric_json, quarantined
from keyline.functions.text import show_value, tuple_line
from keyline.operators.aggregates import key_stats, running_changelog, running_sum
from keyline.operators.envelope import drop_copies
from keyline.operators.retention import FIVE_MINUTES_MS, idle_epochs, last_epoch_aggregates
from keyline.operators.scan import BLOCK_MS, Carry, Running, granule, keyed_scan
from keyline.session import new_run_dir
from keyline.sinks.writers import write_lines
from keyline.sources.topics import arrival_order, message_ms, read_topic

BLOCK_VALUES = 1 << 16  # width of the blocks that a key's values are counted in
STATS_COLUMNS = ["key1", "cnt", "val1_sum", "val2_max"]


def metric_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, f"{data_dir}/metric_messages.parquet")


def decoded_metrics(messages: DataFrame) -> DataFrame:
    """Well-formed metric rows with their envelope (partition, offset, timestamp)."""
    return accepted(decode_metric_json(messages))


def metric_quarantine(messages: DataFrame) -> DataFrame:
    """Rejected metric messages: topic, partition, offset, reason and payload."""
    return quarantined(decode_metric_json(messages)).select("topic", "partition", "offset", "reason", "value")


def group_stats_of(rows: DataFrame) -> DataFrame:
    """Final group-stats table of decoded metric rows."""
    return key_stats(rows, ["key1"], "cnt", sums={"val1_sum": F.col("val1")},
                     maxes={"val2_max": F.col("val2")})


def group_stats_changelog_of(rows: DataFrame, idle_ms: int | None = FIVE_MINUTES_MS,
                             carry: Carry | None = None, block: Column | None = None) -> DataFrame:
    """Group-stats changelog in arrival order, optionally with idle retention."""
    block = granule(message_ms(), BLOCK_MS) if block is None else block
    return running_changelog(
        rows, ["key1"], arrival_order(), block, "cnt",
        sums={"val1_sum": F.col("val1")}, maxes={"val2_max": F.col("val2")},
        idle_ms=idle_ms, t_ms=message_ms(), carry=carry)


def changelog_lines_of(changes: DataFrame) -> DataFrame:
    """Print changes as ``op(key1,cnt,val1_sum,val2_max)`` lines."""
    line = tuple_line(show_value(F.col("key1")), show_value(F.col("cnt")), show_value(F.col("val1_sum")),
                      show_value(F.col("val2_max"), ts_digits=6), prefix=F.col("op"))
    return changes.select("key1", "change_no", line.alias("line"))


# Jobs over a folder of stored tables ------------------------------------------------

def decode_metric_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed metric rows with their source position; malformed ones are left out."""
    return decoded_metrics(metric_messages(spark, data_dir)).select(
        "partition", "offset", "key1", "val1", "val2")


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, integer sum and latest time per key1, without retention."""
    return group_stats_of(decoded_metrics(metric_messages(spark, data_dir)))


def group_stats_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-message changelog of group stats with five-minute idle retention."""
    return group_stats_changelog_of(decoded_metrics(metric_messages(spark, data_dir)), FIVE_MINUTES_MS)


def group_stats_changelog_no_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-message changelog of group stats, state kept forever."""
    return group_stats_changelog_of(decoded_metrics(metric_messages(spark, data_dir)), None)


def group_stats_retention_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stats of each key's last active period (five-minute retention)."""
    rows = decoded_metrics(metric_messages(spark, data_dir))
    return last_epoch_aggregates(
        rows, ["key1"], message_ms(),
        [Running("val1_sum", "sum", F.col("val1")), Running("val2_max", "max", F.col("val2"))])


def metric_idle_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active periods of each metric key, split by five idle minutes."""
    return idle_epochs(decoded_metrics(metric_messages(spark, data_dir)), ["key1"], message_ms())


def metric_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of val1 per key1, one row per message, never reset."""
    rows = decoded_metrics(metric_messages(spark, data_dir))
    out = running_sum(rows, ["key1"], arrival_order(), granule(message_ms(), BLOCK_MS), F.col("val1"))
    return out.select("key1", F.col("position").alias("seq_no"), "val1", "running_sum")


def metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three quartile ranges below a key's first quartile or
    above its third, each with its position and the quartiles.

    Quartiles are exact. They come from a running count over each key's distinct
    values, so a hot key's values never gather in one task.
    """
    readings = (drop_copies(decoded_metrics(metric_messages(spark, data_dir))).where(F.col("val1").isNotNull())
                .select("topic", "partition", "offset", "key1", "val1"))
    values = readings.groupBy("key1", "val1").agg(F.count(F.lit(1)).alias("n"))
    seen = keyed_scan(values, ["key1"], [F.col("val1")], granule(F.col("val1"), BLOCK_VALUES), [Running("up_to", "sum", F.col("n"))])
    total = values.groupBy(F.col("key1").alias("key")).agg(F.sum("n").alias("total"))
    quartiles = (seen.join(total, F.col("key1").eqNullSafe(F.col("key"))).groupBy("key").agg(
        F.min(F.when(4 * F.col("up_to") >= F.col("total"), F.col("val1"))).alias("low"),
        F.min(F.when(4 * F.col("up_to") >= 3 * F.col("total"), F.col("val1"))).alias("high")))
    low, high, val = (F.col(c).cast("decimal(20,0)") for c in ("low", "high", "val1"))
    return (readings.join(quartiles, F.col("key1").eqNullSafe(F.col("key")))
            .where((val < low - 3 * (high - low)) | (val > high + 3 * (high - low)))
            .select("topic", "partition", "offset", "key1", "val1", "low", "high"))


def changelog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retention changelog printed to a text sink, each key's changes in order."""
    lines = changelog_lines_of(group_stats_changelog(spark, data_dir))
    return write_lines(lines, ["key1", "change_no"], new_run_dir(spark, "changelog_lines"))


# Reference SQL (DuckDB, over the stored tables registered as views under
# their names), used by the tests to check the jobs above.

METRIC_ROWS_CTE = r"""
metric_raw AS (
  SELECT "partition", "offset", epoch_ms("timestamp") AS t, decode(value) AS v
  FROM metric_messages WHERE value IS NOT NULL),
metric_obj AS (
  SELECT *, CASE WHEN ok THEN json_extract_string(v, '$.key1') END AS key1,
         CASE WHEN ok THEN trim(json_extract_string(v, '$.val1')) END AS v1,
         CASE WHEN ok THEN json_extract_string(v, '$.val2') END AS v2
  FROM (SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, FALSE) AS ok
        FROM metric_raw)
  WHERE ok),
metric_rows AS (
  SELECT "partition", "offset", t, key1,
         row_number() OVER (ORDER BY t, "partition", "offset") AS seq,
         CAST(v1 AS BIGINT) AS val1, CAST(v2 AS TIMESTAMP) AS val2
  FROM metric_obj
  WHERE (v1 IS NULL OR (regexp_full_match(v1, '-?[0-9]+') AND TRY_CAST(v1 AS BIGINT) IS NOT NULL))
    AND (v2 IS NULL OR (regexp_full_match(v2, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                        AND TRY_CAST(v2 AS TIMESTAMP) IS NOT NULL)))"""

DECODE_METRIC_MESSAGES_SQL = f"""WITH {METRIC_ROWS_CTE}
SELECT "partition", "offset", key1, val1, val2 FROM metric_rows"""

GROUP_STATS_SQL = f"""WITH {METRIC_ROWS_CTE}
SELECT key1, count(*) AS cnt, CAST(sum(val1) AS BIGINT) AS val1_sum, max(val2) AS val2_max
FROM metric_rows GROUP BY key1"""

METRIC_RUNNING_SUM_SQL = f"""WITH {METRIC_ROWS_CTE}
SELECT key1, row_number() OVER w AS seq_no, val1, CAST(sum(val1) OVER w AS BIGINT) AS running_sum
FROM metric_rows
WINDOW w AS (PARTITION BY key1 ORDER BY seq ROWS UNBOUNDED PRECEDING)"""

METRIC_EPOCHS_CTE = r"""
metric_gaps AS (
  SELECT *, t - lag(t) OVER (PARTITION BY key1 ORDER BY seq) AS gap,
         row_number() OVER (PARTITION BY key1 ORDER BY seq) AS p
  FROM metric_rows),
metric_epochs AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap >= 300000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY key1 ORDER BY seq ROWS UNBOUNDED PRECEDING) AS epoch
  FROM metric_gaps)"""

METRIC_IDLE_EPOCHS_SQL = f"""WITH {METRIC_ROWS_CTE}, {METRIC_EPOCHS_CTE}
SELECT key1, CAST(epoch AS BIGINT) AS epoch, make_timestamp(min(t) * 1000) AS first_ts,
       make_timestamp(max(t) * 1000) AS last_ts, count(*) AS cnt
FROM metric_epochs GROUP BY key1, epoch"""

GROUP_STATS_RETENTION_SNAPSHOT_SQL = f"""WITH {METRIC_ROWS_CTE}, {METRIC_EPOCHS_CTE},
last_epoch AS (SELECT *, max(epoch) OVER (PARTITION BY key1) AS last FROM metric_epochs)
SELECT key1, count(*) AS cnt, CAST(sum(val1) AS BIGINT) AS val1_sum, max(val2) AS val2_max
FROM last_epoch WHERE epoch = last GROUP BY key1"""

_CHANGELOG_BODY = """
running AS (
  SELECT *, row_number() OVER w AS q,
         CAST(sum(val1) OVER w AS BIGINT) AS s_new, max(val2) OVER w AS m_new,
         CAST(sum(val1) OVER wx AS BIGINT) AS s_old, max(val2) OVER wx AS m_old
  FROM metric_epochs
  WINDOW w AS (PARTITION BY key1, epoch ORDER BY seq ROWS UNBOUNDED PRECEDING),
         wx AS (PARTITION BY key1, epoch ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT key1, CAST(2 * p - epoch AS BIGINT) AS change_no, CASE WHEN q = 1 THEN '+I' ELSE '+U' END AS op,
       CAST(q AS BIGINT) AS cnt, s_new AS val1_sum, m_new AS val2_max FROM running
UNION ALL
SELECT key1, CAST(2 * p - epoch - 1 AS BIGINT), '-U', CAST(q - 1 AS BIGINT), s_old, m_old
FROM running WHERE q > 1"""

GROUP_STATS_CHANGELOG_SQL = f"WITH {METRIC_ROWS_CTE}, {METRIC_EPOCHS_CTE}, {_CHANGELOG_BODY}"

GROUP_STATS_CHANGELOG_NO_RETENTION_SQL = (
    f"WITH {METRIC_ROWS_CTE}, {METRIC_EPOCHS_CTE.replace('gap >= 300000', 'FALSE')}, {_CHANGELOG_BODY}")

METRIC_OUTLIERS_SQL = f"""WITH {METRIC_ROWS_CTE},
readings AS (SELECT DISTINCT "partition", "offset", key1, val1 FROM metric_rows WHERE val1 IS NOT NULL),
quartiles AS (SELECT key1 AS k, quantile_disc(val1, 0.25) AS low, quantile_disc(val1, 0.75) AS high FROM readings GROUP BY key1)
SELECT 'metric_json' AS topic, "partition", "offset", key1, val1, low, high
FROM readings JOIN quartiles ON key1 IS NOT DISTINCT FROM k
WHERE val1 < low::HUGEINT - 3 * (high::HUGEINT - low) OR val1 > high::HUGEINT + 3 * (high::HUGEINT - low)"""
