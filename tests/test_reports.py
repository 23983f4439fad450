"""Behavior reports, merged names, outliers and printed lines on hand-built rows."""

from __future__ import annotations

import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyline.operators.scan import granule
from keyline.plans import feeds, metrics, reports
from keyline.sinks.writers import write_lines
from tests.test_golden import topic_rows


@pytest.fixture
def stored(spark, tmp_path):
    """Stores payloads as a topic's table and returns the folder."""
    def store(table, payloads, **times):
        topic_rows(spark, payloads, **times).write.parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)
    return store


def found(df):
    return sorted(map(tuple, df.collect()))


def test_funnel_needs_each_step_after_the_last(spark, stored):
    # User 1 takes all steps, 2 buys before the cart, 3 puts it in the cart before
    # the view and again at the same time, 4 has a cart between views, 5 only buys.
    steps = ["1,7,view", "1,7,cart", "1,7,buy", "2,7,view", "2,7,buy", "2,7,cart", "3,7,cart", "3,7,view", "3,7,cart",
             "4,7,view", "4,7,cart", "4,7,view", "4,7,like", "4,7,buy", "5,7,buy", "1,8,View", "1,7,view"]
    times = [0, 1, 2, 0, 1, 2, 0, 1, 1, 0, 1, 2, 3, 4, 0, 0, 9]
    data_dir = stored("behavior_messages", steps, step_ms=times)
    assert found(reports.purchase_funnel(spark, data_dir)) == [(7, 4, 3, 2)]


def test_items_of_the_same_buyers(spark, stored):
    buys = ["1,10,buy", "1,11,buy", "1,12,buy", "2,10,buy", "2,11,buy", "2,11,buy", "3,10,buy", "3,12,view", "4,13,buy"]
    data_dir = stored("behavior_messages", buys)
    assert found(reports.also_bought_items(spark, data_dir)) == [
        (10, 1, 11, 2), (10, 2, 12, 1), (11, 1, 10, 2), (11, 2, 12, 1), (12, 1, 10, 1), (12, 2, 11, 1)]
    assert found(reports.recommended_items(spark, data_dir)) == [(2, 1, 12, 2), (3, 1, 11, 2), (3, 2, 12, 1)]


def test_outliers_at_the_ends_of_64_bits(spark, stored):
    values = [10, 11, 12, 13, 14, 15, 16, 17, 9223372036854775807, -9223372036854775808, 24]
    payloads = [f'{{"key1": "a", "val1": "{v}"}}' for v in values] + ['{"val1": 5}'] * 3
    rows = metrics.metric_outliers(spark, stored("metric_messages", payloads)).collect()
    assert sorted((r.offset, r.val1, r.low, r.high) for r in rows) == [(8, values[8], 11, 17), (9, values[9], 11, 17)]


def test_lines_are_printed_in_order(spark, tmp_path, sf0001):
    lines = feeds.record_lines_of(feeds.latest_value_join_rows(spark, sf0001))
    rows = write_lines(lines, ["line_id"], str(tmp_path)).collect()
    printed = []
    for path in sorted(glob.glob(f"{tmp_path}/text/part-*")):
        with open(path, encoding="utf-8", newline="") as f:
            printed += f.read().split("\n")[:-1]
    assert printed == [r.line for r in sorted(rows, key=lambda r: r.line_id)] and len(printed) > 100
    assert Counter(r.line for r in rows) == Counter(r.line for r in lines.collect())


@pytest.mark.parametrize("width", [1, 1000, 299_999])
def test_block_width_does_not_matter(spark, sf0001, width):
    rows = metrics.decoded_metrics(metrics.metric_messages(spark, sf0001))
    for idle_ms in (300_000, None):
        changes = metrics.group_stats_changelog_of(rows, idle_ms, block=granule(F.unix_millis("timestamp"), width))
        assert found(changes.na.fill("", ["key1"]).select("key1", "change_no", "op", "cnt")) == found(
            metrics.group_stats_changelog_of(rows, idle_ms, block=granule(F.unix_millis("timestamp"), 60_000))
            .na.fill("", ["key1"]).select("key1", "change_no", "op", "cnt"))
