"""Laws that tie the emission levels together, and sinks without servers."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from keyline.plans import behavior, feeds, people, words
from keyline.sinks.writers import append_jdbc, script_statements


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_running_word_count_ends_at_totals(spark, sf001):
    last = words.word_count_running(spark, sf001).groupBy("word").agg(F.max("cnt").alias("cnt"))
    assert rows(last) == rows(words.word_count_totals(spark, sf001))


def test_sketches_within_two_percent(spark, sf001):
    approx = words.approx_distinct_words(spark, sf001).first()[0]
    exact = words.word_count_totals(spark, sf001).count()
    assert abs(approx - exact) <= 0.02 * exact
    est = {r.behavior: r.users for r in behavior.approx_users_per_behavior(spark, sf001).collect()}
    for r in behavior.behavior_counts_by_type(spark, sf001).collect():
        assert abs(est[r.behavior] - r.users) <= 0.02 * r.users


def test_join_emits_one_row_per_line(spark, sf001):
    joined = feeds.latest_value_join_job(spark, sf001)
    lines = feeds.decoded_feeds(feeds.feed_lines(spark, sf001))
    assert joined.count() == lines.count() == joined.select("line_id").distinct().count()


def test_script_statements_skip_blanks_and_comments():
    text = "-- a comment\n\nSET x = 1;\nINSERT INTO s\nSELECT 1;\n  \n-- end\n"
    assert script_statements(text) == ["SET x = 1", "INSERT INTO s\nSELECT 1"]


def test_jdbc_append_checks_columns_first(spark, sf0001):
    # An in-memory database inside this JVM; local mode only.
    url = "jdbc:derby:memory:people_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    spark.createDataFrame([("x", 1)], "name string, age int").limit(0).write.jdbc(url, "people", "overwrite", props)
    spark.createDataFrame([(1, "t")], "id int, title string").limit(0).write.jdbc(url, "books", "overwrite", props)
    loaded = people.person_json_load(spark, sf0001)
    with pytest.raises(ValueError):
        append_jdbc(loaded, url, "books", props, required=["name", "age"])
    append_jdbc(loaded, url, "people", props, required=["name", "age"])
    back = spark.read.jdbc(url, "people", properties=props)
    assert rows(back.select("NAME", "AGE")) == rows(loaded)
