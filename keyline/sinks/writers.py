"""Sinks: topic, database table, text lines and grouped inserts.

Every writer takes its endpoint and credentials as arguments; nothing is
hard-coded. Batch tables and streams are both accepted where Spark allows.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None,
                options: dict | None = None):
    """Write ``value`` (text) as keyless messages to a Kafka topic.

    A stream needs ``checkpoint``; returns the started query. Needs the Kafka
    connector on the cluster's class path.
    """
    out = df.select(F.col("value").cast("string").alias("value"))
    if df.isStreaming:
        w = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("topic", topic).option("checkpointLocation", checkpoint))
        for k, v in (options or {}).items():
            w = w.option(k, v)
        return w.start()
    w = out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()
    return None


def table_columns(spark: SparkSession, url: str, table: str, properties: dict) -> list[str]:
    """Column names of a database table, lower-cased (reads no rows)."""
    probe = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t", properties=properties)
    return [c.lower() for c in probe.columns]


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict,
                required: list[str] | None = None) -> None:
    """Append rows to a database table, one insert per row, no upsert.

    Refuses to start unless the table has every ``required`` column; columns
    are matched by name. Each task writes its own partition.
    """
    spark = df.sparkSession
    required = [c.lower() for c in (required or df.columns)]
    have = table_columns(spark, url, table, properties)
    missing = [c for c in required if c not in have]
    if missing:
        raise ValueError(f"table {table} lacks columns {missing}; it has {have}")
    df.write.jdbc(url, table, mode="append", properties=properties)


def write_lines(lines: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Print the ``line`` column as text files below ``folder``/text, and return the
    rows that were printed.

    File names follow ``order``, and so do the lines of each file. Every task
    sorts and writes a range of its own.
    """
    lines.write.parquet(f"{folder}/rows")  # computed once, for the sort and the caller
    rows = lines.sparkSession.read.parquet(f"{folder}/rows")
    rows.orderBy(*order).select("line").write.text(f"{folder}/text")
    return rows


@dataclass
class Insert:
    sink: str
    sink_columns: list[str]
    query: DataFrame


@dataclass
class InsertSet:
    """Several inserts submitted together, each into its own sink folder.

    Query columns map to sink columns by position; a count mismatch is
    refused before anything runs. All inserts run at the same time, so the
    cluster is busy until the last one ends. Sources that several of them read
    are best persisted by the caller.
    """

    root: str
    inserts: list[Insert] = field(default_factory=list)

    def add(self, sink: str, sink_columns: list[str], query: DataFrame) -> "InsertSet":
        if len(query.columns) != len(sink_columns):
            raise ValueError(f"insert into {sink}: query has {len(query.columns)} columns, "
                             f"sink has {len(sink_columns)}")
        self.inserts.append(Insert(sink, sink_columns, query))
        return self

    def path(self, sink: str) -> str:
        return f"{self.root}/{sink}"

    def execute(self) -> dict[str, int]:
        """Run all inserts; returns how many rows each sink received, counted
        while they are written."""
        def run(ins: Insert) -> int:
            written = Observation()
            rows = ins.query.toDF(*ins.sink_columns).observe(written, F.count(F.lit(1)).alias("rows"))
            rows.write.mode("append").parquet(self.path(ins.sink))
            return written.get["rows"]

        received = dict.fromkeys((ins.sink for ins in self.inserts), 0)
        with ThreadPoolExecutor(max(1, len(self.inserts))) as pool:
            for ins, rows in zip(self.inserts, pool.map(run, self.inserts)):
                received[ins.sink] += rows
        return received


# What a semicolon may stand in without ending a statement, then comments.
_QUOTED = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`"""
_COMMENT = r"--[^\n]*+|/\*(?!\+).*?\*/"
_SCRIPT_PART = re.compile(f"(?P<quoted>{_QUOTED})|(?P<comment>{_COMMENT})|(?P<end>;)|.", re.S)


def script_statements(text: str) -> list[str]:
    """Statements of a SQL script, without comments. Semicolons outside quotes
    and comments separate them; the last needs none."""
    parts = ("\0" if m["end"] else " " if m["comment"] else m[0] for m in _SCRIPT_PART.finditer(text))
    return [s for statement in "".join(parts).split("\0") if (s := statement.strip())]


def run_insert_script(spark: SparkSession, text: str, sinks: dict[str, list[str]], root: str) -> dict[str, int]:
    """Run every ``INSERT INTO sink SELECT ...`` of a script as one submission;
    returns the rows per sink.

    Other statements (views, settings) run first through Spark SQL; each
    insert's ``SELECT`` is planned by Spark SQL and bound to the declared
    sink columns by position.
    """
    inserts = InsertSet(root)
    for stmt in script_statements(text):
        head = stmt.split(None, 3)
        if len(head) == 4 and head[0].lower() == "insert" and head[1].lower() == "into":
            sink, query = head[2], head[3]
            if sink not in sinks:
                raise ValueError(f"unknown sink {sink}")
            inserts.add(sink, sinks[sink], spark.sql(query))
        else:
            spark.sql(stmt)
    return inserts.execute()
