"""Payloads, scripts and values that are easily taken for something else."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from keyline.functions.decode import decode_behavior_csv, decode_person_json, decode_score_json
from keyline.functions.text import show_value
from keyline.operators.ranking import rank_desc
from keyline.plans import metrics, quarantine
from keyline.sinks.writers import script_statements

GOOD = '{"user_name":"u","score":1}'


def test_only_one_whole_json_object_is_accepted(spark):
    payloads = {GOOD: None, f" {GOOD}\n": None, "{}": None, f"{GOOD} junk": "bad_json", GOOD + GOOD: "bad_json",
                f"{GOOD}]": "bad_json", f"{GOOD},{GOOD}": "bad_json", f"[{GOOD}]": "bad_json", "": "bad_json",
                "null": "bad_json", "1": "bad_json", GOOD[:-1]: "bad_json", None: "null_value"}
    rows = spark.createDataFrame([(p,) for p in payloads], "value string")
    assert {r.value: r.reason for r in decode_score_json(rows).collect()} == payloads
    person = spark.createDataFrame([('{"name":"n","age":1} x',), ('{"name":"n","age":1}',)], "value string")
    assert [r.reason for r in decode_person_json(person).collect()] == ["bad_json", None]


def test_payloads_are_parsed_once(spark):
    rows = decode_score_json(spark.createDataFrame([(GOOD,)], "value string")).where("reason IS NULL")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_long_quoted_field(spark):
    quotes = '"' * 20_000
    rows = spark.createDataFrame([(f'1,2,"{quotes * 2}"',), ('1,2,"a""b,c"',), ('1,2,5" tape',)], "value string")
    assert [(r.behavior, r.reason) for r in decode_behavior_csv(rows).collect()] == [
        (quotes, None), ('a"b,c', None), (None, "field_count")]


def test_script_statements():
    script = "-- first; no statement\nSET a = 1; INSERT INTO s SELECT ';' /* ; */ AS c, \"--\" AS d\n;\n\nINSERT INTO t\nSELECT 2"
    assert [" ".join(s.split()) for s in script_statements(script)] == [
        "SET a = 1", "INSERT INTO s SELECT ';' AS c, \"--\" AS d", "INSERT INTO t SELECT 2"]


def test_ranks_at_both_ends_of_64_bits(spark):
    values = [-(1 << 63), -1, 0, 1, (1 << 63) - 1, None]
    rows = spark.createDataFrame([("k", v, i) for i, v in enumerate(values)], "k string, v bigint, i bigint")
    ranked = rank_desc(rows, ["k"], F.col("v"), [F.col("i")], 1000, F.col("i"))
    assert [r.v for r in ranked.orderBy("rn").collect()] == [*reversed(values[:-1]), None]


def test_printed_times_do_not_depend_on_the_zone(spark):
    skipped = datetime.datetime(2026, 3, 8, 2, 30, 0, 120_000)  # no such time in New York
    rows = spark.createDataFrame([(skipped,)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert tuple(rows.select(show_value(F.col("t"), 3), show_value(F.col("t"), 0)).first()) == (
            "2026-03-08 02:30:00.120", "2026-03-08 02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_every_message_is_accepted_or_quarantined(spark, odd):
    messages = spark.read.parquet(f"{odd}/metric_messages.parquet")
    rejected = quarantine.rejected_metrics(spark, odd)
    assert rejected.count() + metrics.decoded_metrics(messages).count() == messages.count()
    assert rejected.where("value IS NULL").select("reason").distinct().collect() == [("null_value",)]
