"""Word-count jobs over a line feed.

Lines split at single spaces with the feed's rules (see
:mod:`keyline.functions.split`); words compare as exact strings. Offered as
the running count (one output per token, in arrival order), the final
totals, the top twenty, the heavy hitters and a distinct-word estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.split import tokens
from keyline.operators.ranking import top_n
from keyline.operators.scan import Running, granule, keyed_scan
from keyline.sources.lines import read_text_lines

# Block width of the running count, in line ids.
BLOCK_LINES = 1 << 12
SKETCH_RSD = 0.005
HEAVY_SHARE = 0.01


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_lines(spark, f"{data_dir}/text_lines.parquet")


def word_totals_of(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each distinct token over all lines."""
    return tokens(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_counts_of(lines: DataFrame) -> DataFrame:
    """One row per token with the word's count so far in (line_id, pos) order."""
    toks = tokens(lines, "line", keep=["line_id"])
    s = keyed_scan(toks, ["word"], [F.col("line_id"), F.col("pos")],
                   granule(F.col("line_id"), BLOCK_LINES), [])
    return s.select("line_id", F.col("pos").cast("int").alias("pos"), "word",
                    F.col("position").cast("long").alias("cnt"))


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per word, one output per token, never reset."""
    return running_counts_of(text_lines(spark, data_dir))


def word_count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of each word."""
    return word_totals_of(text_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent words; ties to the smaller word in byte order."""
    totals = word_count_totals(spark, data_dir)
    return top_n(totals, 20, [F.col("cnt").desc(), F.col("word").asc()]).select("rank", "word", "cnt")


def heavy_words_of(totals: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Words holding at least ``share`` of all tokens, with their counts.

    The counts come from the partial-aggregated totals, so they are exact;
    only words at or above the threshold are reported. The token total is
    one number computed first; the threshold then filters the totals.
    """
    n = totals.agg(F.sum("cnt")).first()[0] or 0
    return (totals.where(F.col("cnt") >= F.lit(n * share))
            .select("word", F.col("cnt").cast("double").alias("est_cnt")))


def heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that make up at least one percent of all tokens."""
    return heavy_words_of(word_count_totals(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++)."""
    toks = tokens(text_lines(spark, data_dir))
    return toks.agg(F.approx_count_distinct("word", SKETCH_RSD).cast("double").alias("distinct_words"))


# Reference SQL (DuckDB over the stored tables), used by the tests.

TOKENS_CTE = r"""
tokens AS (
  SELECT line_id, generate_subscripts(w, 1) - 1 AS pos, unnest(w) AS word
  FROM (SELECT line_id,
          CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
               ELSE string_split(rtrim(line, ' '), ' ') END AS w
        FROM text_lines))"""

WORD_COUNT_TOTALS_SQL = f"""WITH {TOKENS_CTE}
SELECT word, count(*) AS cnt FROM tokens GROUP BY word"""

WORD_COUNT_RUNNING_SQL = f"""WITH {TOKENS_CTE}
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt
FROM tokens"""

TOP_WORDS_SQL = f"""WITH {TOKENS_CTE}, totals AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, encode(word)) AS INTEGER) AS rank, word, cnt
FROM totals ORDER BY cnt DESC, encode(word) LIMIT 20"""

HEAVY_WORDS_SQL = f"""WITH {TOKENS_CTE}, totals AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
SELECT word, CAST(cnt AS DOUBLE) AS est_cnt FROM totals
WHERE cnt >= 0.01 * (SELECT sum(cnt) FROM totals)"""
