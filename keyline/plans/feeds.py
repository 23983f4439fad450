"""Latest-value join jobs over two ``key,value`` line feeds.

The left feed's value expires 30 s after it arrived; the right feed's value
lives forever (both expiries are parameters). Rows come out in arrival
(``line_id``) order, one per well-formed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.decode import accepted, decode_key_value, quarantined
from keyline.functions.text import show_value, tuple_line
from keyline.operators.joins import latest_value_join, latest_values, match_summary
from keyline.operators.scan import Carry, granule
from keyline.session import new_run_dir
from keyline.sinks.writers import write_lines
from keyline.sources.lines import read_feed_lines

THIRTY_SECONDS_MS = 30_000
# Block width of the join scan, in line ids.
BLOCK_LINES = 1 << 14
JOIN_COLUMNS = ["line_id", "k", "left_val", "right_val"]


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_lines(spark, f"{data_dir}/feed_lines.parquet")


def decoded_feeds(lines: DataFrame) -> DataFrame:
    """Well-formed feed lines with ``k`` and ``v``."""
    return accepted(decode_key_value(lines))


def feed_quarantine(lines: DataFrame) -> DataFrame:
    return quarantined(decode_key_value(lines)).select("line_id", "side", "line", "reason")


def join_feeds(rows: DataFrame, left_ttl_ms: int | None = THIRTY_SECONDS_MS,
               right_ttl_ms: int | None = None, carry: Carry | None = None) -> DataFrame:
    """Latest-value join of decoded feed lines, in ``line_id`` order."""
    return latest_value_join(rows, "k", [F.col("line_id")], granule(F.col("line_id"), BLOCK_LINES),
                             F.col("v"), F.col("arrived_ms"), left_ttl_ms=left_ttl_ms,
                             right_ttl_ms=right_ttl_ms, carry=carry)


def record_lines_of(joined: DataFrame) -> DataFrame:
    """Print join rows as ``(k,left_val,right_val)``."""
    line = tuple_line(show_value(F.col("k")), show_value(F.col("left_val")), show_value(F.col("right_val")))
    return joined.select("line_id", line.alias("line"))


def latest_value_join_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rows including the side of the line that produced them."""
    return join_feeds(decoded_feeds(feed_lines(spark, data_dir)))


def latest_value_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line paired with the other feed's latest value; left values expire after 30 s."""
    return latest_value_join_rows(spark, data_dir).select(*JOIN_COLUMNS)


def latest_value_join_no_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The join with no expiry on either side."""
    return join_feeds(decoded_feeds(feed_lines(spark, data_dir)), None, None).select(*JOIN_COLUMNS)


def latest_value_join_both_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The join where both sides' values expire 30 s after arrival."""
    return join_feeds(decoded_feeds(feed_lines(spark, data_dir)),
                      THIRTY_SECONDS_MS, THIRTY_SECONDS_MS).select(*JOIN_COLUMNS)


def latest_values_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-key state: latest left and right value and line counts."""
    rows = decoded_feeds(feed_lines(spark, data_dir))
    return latest_values(rows, "k", F.col("line_id"), F.col("v"))


def join_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the join's rows matched, per side."""
    return match_summary(latest_value_join_rows(spark, data_dir))


def join_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The join rows printed as tuple lines to a text sink, in arrival order."""
    lines = record_lines_of(latest_value_join_rows(spark, data_dir))
    return write_lines(lines, ["line_id"], new_run_dir(spark, "join_record_lines"))


# Reference SQL (DuckDB over the stored tables), used by the tests.

FEED_ROWS_CTE = r"""
feed_split AS (
  SELECT line_id, side, arrived_ms,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM feed_lines),
feed_rows AS (
  SELECT line_id, side, arrived_ms, f[1] AS k, f[2] AS v FROM feed_split WHERE len(f) >= 2),
feed_last AS (
  SELECT *,
    last_value(CASE WHEN side = 'L' THEN v END IGNORE NULLS) OVER w AS l_v,
    last_value(CASE WHEN side = 'L' THEN arrived_ms END IGNORE NULLS) OVER w AS l_t,
    last_value(CASE WHEN side = 'R' THEN v END IGNORE NULLS) OVER w AS r_v,
    last_value(CASE WHEN side = 'R' THEN arrived_ms END IGNORE NULLS) OVER w AS r_t
  FROM feed_rows
  WINDOW w AS (PARTITION BY k ORDER BY line_id ROWS UNBOUNDED PRECEDING))"""


def _join_sql(left_ttl: int | None, right_ttl: int | None, with_side: bool = False) -> str:
    left = "l_v" if left_ttl is None else f"CASE WHEN arrived_ms < l_t + {left_ttl} THEN l_v END"
    right = "r_v" if right_ttl is None else f"CASE WHEN arrived_ms < r_t + {right_ttl} THEN r_v END"
    side = "side, " if with_side else ""
    return f"""WITH {FEED_ROWS_CTE}
SELECT line_id, {side}k, CASE WHEN side = 'L' THEN v ELSE {left} END AS left_val,
       CASE WHEN side = 'R' THEN v ELSE {right} END AS right_val
FROM feed_last"""


LATEST_VALUE_JOIN_SQL = _join_sql(THIRTY_SECONDS_MS, None)
LATEST_VALUE_JOIN_NO_EXPIRY_SQL = _join_sql(None, None)
LATEST_VALUE_JOIN_BOTH_EXPIRY_SQL = _join_sql(THIRTY_SECONDS_MS, THIRTY_SECONDS_MS)

LATEST_VALUES_PER_KEY_SQL = f"""WITH {FEED_ROWS_CTE}
SELECT k, arg_max(v, line_id) FILTER (WHERE side = 'L') AS left_val,
       arg_max(v, line_id) FILTER (WHERE side = 'R') AS right_val,
       count(*) FILTER (WHERE side = 'L') AS left_lines, count(*) FILTER (WHERE side = 'R') AS right_lines
FROM feed_rows GROUP BY k"""

JOIN_MATCH_SUMMARY_SQL = f"""WITH joined AS ({_join_sql(THIRTY_SECONDS_MS, None, with_side=True)})
SELECT side, count(*) AS lines,
       count(*) FILTER (WHERE left_val IS NOT NULL AND right_val IS NOT NULL) AS matched,
       count(*) FILTER (WHERE left_val IS NULL) AS left_missing,
       count(*) FILTER (WHERE right_val IS NULL) AS right_missing
FROM joined GROUP BY side"""

JOIN_RECORD_LINES_SQL = f"""WITH joined AS ({LATEST_VALUE_JOIN_SQL})
SELECT line_id, '(' || k || ',' || coalesce(left_val, 'null') || ',' || coalesce(right_val, 'null') || ')' AS line
FROM joined"""
