"""Streaming runs equal the batch jobs, across a stop and a restart."""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter

import pytest

from keyline.plans import behavior, metrics
from keyline.session import new_run_dir
from keyline.sinks.latest import LatestRows
from keyline.sinks.writers import run_insert_script
from keyline.sources.lines import FEED_LINES_SCHEMA
from keyline.sources.topics import TOPIC_SCHEMA
from keyline.streaming import jobs
from keyline.streaming.replay import run_until_done


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_group_stats_restart_equals_batch(spark, sf0001):
    assert rows(jobs.group_stats_restart(spark, sf0001)) == rows(metrics.group_stats(spark, sf0001))


def test_behavior_ingest_restart_writes_each_row_once(spark, sf0001):
    assert rows(jobs.behavior_ingest_restart(spark, sf0001)) == rows(behavior.behavior_csv_ingest(spark, sf0001))


STOPS = [(0.5,), (0.2, 0.3, 0.9)]


def test_repeated_micro_batch_replaces_its_rows(spark, tmp_path):
    sink = LatestRows(str(tmp_path), ["word"])
    for batch_id, counts in ((0, [("a", 1), ("b", 1)]), (1, [("a", 2)]), (1, [("a", 3)]), (10, [("c", 1)]), (9, [("c", 7)])):
        sink(spark.createDataFrame(counts, "word string, cnt long"), batch_id)
    assert rows(sink.read(spark)) == rows(spark.createDataFrame([("a", 3), ("b", 1), ("c", 1)]))


def feed(spark, run, line_id, side, line):
    spark.createDataFrame([(line_id, side, 0, line)], FEED_LINES_SCHEMA).write.mode("append").parquet(f"{run}/{side}")


def test_left_value_expires_by_the_wall_clock(spark):
    run = new_run_dir(spark, "test_live_join")
    spark.createDataFrame([], FEED_LINES_SCHEMA).write.parquet(f"{run}/R")
    read_at = {}

    def arrive(line_id, side, line):
        feed(spark, run, line_id, side, line)
        job, lines = jobs.live_join(spark, run, left_ttl_ms=20_000)
        read_at[line_id] = time.time()
        run_until_done(lambda: job.start(lines))
        return job.output(spark)

    arrive(1, "L", "a,l1")
    arrive(2, "R", "a,r1")  # neither refreshes the left value nor keeps it
    time.sleep(max(0, read_at[1] + 32 - time.time()))
    found = {r.line_id: (r.left_val, r.right_val) for r in arrive(3, "R", "a,r2").collect()}
    assert found == {1: ("l1", None), 2: ("l1", "r1"), 3: (None, "r2")}


@pytest.mark.parametrize("name, payload", [
    ("group_stats", '{"key1": "a", "val1": 1}'), ("latest_score", '{"user_name": "a", "score": 1, "ts": %d}')])
def test_idle_keys_are_forgotten_by_the_wall_clock(spark, name, payload):
    run = new_run_dir(spark, "test_live_changelog")

    def arrive(offset, idle_ms):
        value = (payload % offset if "%d" in payload else payload).encode()
        old = dt.datetime(2020, 1, 1)
        spark.createDataFrame([(None, value, "t", 0, offset, old, 0)], TOPIC_SCHEMA).write.mode("append").parquet(f"{run}/{name}/input")
        job, messages = jobs.live_changelog(spark, run, name, idle_ms)
        run_until_done(lambda: job.start(messages))
        return sorted((r.change_no, r.op) for r in job.output(spark).collect())

    arrive(1, 600_000)
    assert arrive(2, 600_000) == [(1, "+I"), (2, "-U"), (3, "+U")]
    assert arrive(3, 1) == [(1, "+I"), (2, "-U"), (3, "+U"), (4, "+I")]  # one idle millisecond is over


def test_update_mode_folds_to_snapshot(spark, sf0001):
    updates = jobs.group_stats_update_mode(spark, sf0001)
    last = {}
    for r in sorted(updates.collect(), key=lambda r: r.batch_id):
        last[r.key1] = (r.key1, r.cnt, r.val1_sum, r.val2_max)
    assert Counter(last.values()) == rows(metrics.group_stats(spark, sf0001))


def test_statement_set_counts_rows_while_writing(spark, sf0001):
    assert jobs.statement_set_job(spark, sf0001).inputFiles() == []  # no sink is read again


def test_inserts_count_the_rows_of_each_sink(spark, tmp_path):
    script = """INSERT INTO a SELECT id FROM range(3); INSERT INTO b SELECT id FROM range(5) WHERE id > 9; INSERT INTO c SELECT id FROM range(0)"""
    received = run_insert_script(spark, script, {"a": ["x"], "b": ["x"], "c": ["x"]}, str(tmp_path))
    assert received == {"a": 3, "b": 0, "c": 0}
    assert spark.read.parquet(f"{tmp_path}/a").count() == 3
