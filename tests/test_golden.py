"""Small hand-built inputs with known answers, odd rows included."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyline.functions.decode import (decode_behavior_csv, decode_key_value, decode_metric_json,
                                      decode_person_json, decode_score_json)
from keyline.functions.split import split_words
from keyline.operators import scan
from keyline.operators.joins import latest_value_join
from keyline.operators.ranking import top1_changelog
from keyline.operators.scan import granule
from keyline.plans.metrics import group_stats_changelog_of, group_stats_of

T0 = dt.datetime(2024, 12, 27, 0, 0, 0)


def topic_rows(spark, payloads, topic="t", start_ms=None, step_ms=1000):
    """Envelope rows for the given payloads, one message per payload in order."""
    base = start_ms if start_ms is not None else int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = []
    for i, p in enumerate(payloads):
        ms = base + (i * step_ms if isinstance(step_ms, int) else step_ms[i])
        ts = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)
        rows.append((None, None if p is None else p.encode("utf-8"), topic, 0, i, ts, 0))
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp, timestampType int")


@pytest.mark.parametrize("line,expected", [
    ("a b a", ["a", "b", "a"]), ("a  b ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]),
    ("  ", []), ("A a\tb", ["A", "a\tb"]), ("x\r", ["x\r"]), ("é é", ["é", "é"]),
])
def test_split_words(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line string").select(split_words(F.col("line"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("line,kv", [
    ("a,1", ("a", "1")), ("a,1,z", ("a", "1")), (",1", ("", "1")), ("a,,z", ("a", "")),
    ("a,", None), ("a", None), ("", None), (",,,", None), ("A ,x\r", ("A ", "x\r")),
])
def test_parse_key_value(spark, line, kv):
    r = decode_key_value(spark.createDataFrame([(line,)], "line string")).first()
    assert (None if r.reason else (r.k, r.v)) == kv
    if kv is None:
        assert r.reason == "field_count"


@pytest.mark.parametrize("payload,expected", [
    ("1,2,pv", (1, 2, "pv", None)), ("1, 2,pv", (1, 2, "pv", None)), ('1,2,"a,b"', (1, 2, "a,b", None)),
    ("1,2,", (1, 2, "", None)), ('1,2,"say ""hi"""', (1, 2, 'say "hi"', None)), ("-1,-2,x\r", (-1, -2, "x\r", None)),
    ('" 7 ",8,VIEW', (7, 8, "VIEW", None)),
    ("1,2", (None, None, None, "field_count")), ("1,2,pv,x", (None, None, None, "field_count")),
    ("", (None, None, None, "field_count")), ('1,2,"open', (None, None, None, "field_count")),
    ("x,2,pv", (None, None, None, "bad_type")), ("99999999999999999999,2,pv", (None, None, None, "bad_type")),
    (None, (None, None, None, "null_value")),
])
def test_behavior_csv(spark, payload, expected):
    r = decode_behavior_csv(topic_rows(spark, [payload])).first()
    got = (r.user_id, r.item_id, r.behavior, r.reason) if r.reason is None else (None, None, None, r.reason)
    assert got == expected


@pytest.mark.parametrize("payload,expected", [
    ('{"user_name":"u","score":12,"ts":1}', ("u", 12, 1, None)),
    ('{"ts": "5", "score": "7", "user_name": "u", "client": "x"}', ("u", 7, 5, None)),
    ('{"user_name":"u"}\n', ("u", None, None, None)),
    ("{}", (None, None, None, None)),
    ('{"user_name":null,"score":null}', (None, None, None, None)),
    ('{"user_name":"u","score":3.5}', "bad_type"), ('{"user_name":"u","score":"x"}', "bad_type"),
    ('{"user_name":"u","ts":', "bad_json"), ("[1]", "bad_json"), ("null", "bad_json"),
    ("{'user_name':'u'}", "bad_json"), ("", "bad_json"), (None, "null_value"),
])
def test_score_json(spark, payload, expected):
    r = decode_score_json(topic_rows(spark, [payload])).first()
    got = (r.user_name, r.score, r.ts, None) if r.reason is None else r.reason
    assert got == expected


@pytest.mark.parametrize("payload,expected", [
    ('{"key1":"a","val1":"1","val2":"2024-12-27 22:11:00.000"}', ("a", 1, dt.datetime(2024, 12, 27, 22, 11), None)),
    ('{"key1":"a","val1":" 12 ","val2":"2024-12-27 22:11:00.123456"}',
     ("a", 12, dt.datetime(2024, 12, 27, 22, 11, 0, 123456), None)),
    ('{"key1":"a","val1":5,"val2":"2024-12-27 22:11:00"}', ("a", 5, dt.datetime(2024, 12, 27, 22, 11), None)),
    ('{"key1":"a","val1":"1.5"}', "bad_type"), ('{"key1":"a","val2":"2024-12-27T22:11:00"}', "bad_type"),
    ('{"key1":"a","val2":"n/a"}', "bad_type"), ('{"key1":"a","val2":"2024-02-30 01:00:00"}', "bad_type"),
    ('{"key1":"a","val2":"2024-12-27 22:11:00.1234567"}', "bad_type"),
])
def test_metric_json(spark, payload, expected):
    r = decode_metric_json(topic_rows(spark, [payload])).first()
    got = (r.key1, r.val1, r.val2, None) if r.reason is None else r.reason
    assert got == expected


@pytest.mark.parametrize("payload,expected", [
    ('{"name":"n","age":3}', ("n", 3)), ('{"name":"n","age":"3"}', ("n", 3)), ('{"name":"n"}', ("n", None)),
    ('{"name":"","age":-4}', ("", -4)),
    ('{"name":"n","age":3,"z":1}', "unknown_field"), ('{bad', "bad_json"),
    ('{"name":"n","age":2147483648}', "bad_type"), ('{"name":"n","age":1.5}', "bad_type"),
])
def test_person_json(spark, payload, expected):
    r = decode_person_json(topic_rows(spark, [payload])).first()
    got = (r["name"], r.age) if r.reason is None else r.reason
    assert got == expected


def test_group_stats_sample_and_changelog(spark):
    payloads = [json.dumps({"key1": "a", "val1": v, "val2": f"2024-12-27 {t}.000"})
                for v, t in [("1", "22:11:00"), ("2", "23:11:00"), ("3", "22:10:00"), ("1", "22:11:00")]]
    rows = decode_metric_json(topic_rows(spark, payloads)).where("reason IS NULL")
    snap = group_stats_of(rows).first()
    assert (snap.cnt, snap.val1_sum, snap.val2_max) == (4, 7, dt.datetime(2024, 12, 27, 23, 11))
    changes = [tuple(r) for r in group_stats_changelog_of(rows, None).orderBy("change_no").collect()]
    assert [c[2] for c in changes] == ["+I", "-U", "+U", "-U", "+U", "-U", "+U"]
    assert [c[1] for c in changes] == list(range(1, 8))
    assert changes[-1][3:5] == (4, 7)
    assert changes[0][3:6] == (1, 1, dt.datetime(2024, 12, 27, 22, 11))
    assert changes[2][5] == dt.datetime(2024, 12, 27, 23, 11)


def test_idle_retention_restarts_a_key(spark):
    # Messages at 0, 4, 8 and 13 minutes: the last one follows five idle minutes.
    payloads = [json.dumps({"key1": "a", "val1": str(v)}) for v in (1, 2, 3, 4)]
    rows = decode_metric_json(topic_rows(spark, payloads, step_ms=[0, 240000, 480000, 780000])).where("reason IS NULL")
    changes = [(r.change_no, r.op, r.cnt, r.val1_sum)
               for r in group_stats_changelog_of(rows, 300_000).orderBy("change_no").collect()]
    assert changes == [(1, "+I", 1, 1), (2, "-U", 1, 1), (3, "+U", 2, 3), (4, "-U", 2, 3), (5, "+U", 3, 6),
                       (6, "+I", 1, 4)]


def test_top1_changelog_ties_and_nulls(spark):
    # One user: ts 1, 5, 2, a tie at 5 and a null; then a user whose first rows have null ts.
    data = [("u", 1, 12, 1), ("u", 2, 12, 5), ("u", 3, 12, 2), ("u", 4, 99, 5), ("u", 5, 77, None),
            ("v", 6, 1, None), ("v", 7, 2, None), ("v", 8, 3, 4)]
    df = spark.createDataFrame(data, "user_name string, seq long, score long, ts long")
    out = top1_changelog(df, ["user_name"], F.col("ts"), [F.col("seq")], granule(F.col("seq"), 2), ["score", "ts"])
    got = sorted((r.user_name, r.change_no, r.op, r.score, r.ts) for r in out.collect())
    assert got == [("u", 1, "+I", 12, 1), ("u", 2, "-U", 12, 1), ("u", 3, "+U", 12, 5),
                   ("v", 1, "+I", 1, None), ("v", 2, "-U", 1, None), ("v", 3, "+U", 3, 4)]


def score_changes(df, idle_ms=None):
    return top1_changelog(df, ["user_name"], F.col("ts"), [F.col("seq")], granule(F.col("seq"), 2), ["score", "ts"],
                          idle_ms=idle_ms, t_ms=F.col("seq"))


# Made up: a busy user, one without a name, repeated messages and some without a place in order.
SCORES = [("u" if n % 3 else None, n, n * 10, None if n % 7 < 2 else n * 37 % 23) for n in range(30)] * 2
SCORES += [("v", 5, 1, None), ("w", 6, None, 3), ("w", None, 4, 9), (None, None, 5, 1)]


@pytest.mark.parametrize("idle_ms", [None, 3])
def test_winner_changes_need_one_shuffle(spark, idle_ms):
    df = spark.createDataFrame(SCORES, "user_name string, seq long, score long, ts long")
    plan = score_changes(df, idle_ms)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


@pytest.mark.parametrize("idle_ms", [None, 3])
def test_winner_changes_are_the_same_for_crowded_keys(spark, monkeypatch, idle_ms):
    df = spark.createDataFrame(SCORES, "user_name string, seq long, score long, ts long")

    def changes(crowded_rows):
        monkeypatch.setattr(scan, "CROWDED_ROWS", crowded_rows)
        return Counter(tuple(r) for r in score_changes(df, idle_ms).collect())

    by_key = changes(1000)
    assert by_key == changes(30) == changes(0)  # one crowded user, then all of them
    assert {c[0] for c in by_key} == {"u", "v", "w", None}
    assert sum(n for c, n in by_key.items() if c[0] is None and c[2] == "+I") == (1 if idle_ms is None else 10)
    assert ("w", 1, "+I", None, 3) in by_key and ("w", 2, "-U", None, 3) not in by_key


def test_latest_value_join_timeline(spark):
    rows = [(1, 0, "L", "a", "l1"), (2, 5000, "R", "a", "r1"), (3, 10000, "R", "a", "r2"),
            (4, 20000, "L", "a", "l2"), (5, 40000, "R", "a", "r3"), (6, 41000, "R", "b", "x1"),
            (7, 50000, "R", "a", "r4"), (8, 51000, "R", "a", "r5"), (9, 600000, "L", "a", "l3"),
            (10, 601000, "L", "b", "y1")]
    df = spark.createDataFrame(rows, "seq long, t_ms long, side string, k string, v string")

    def run(left_ttl, right_ttl):
        out = latest_value_join(df, "k", [F.col("seq")], granule(F.col("seq"), 3), F.col("v"), F.col("t_ms"),
                                left_ttl_ms=left_ttl, right_ttl_ms=right_ttl)
        return [(r.left_val, r.right_val) for r in out.orderBy("seq").collect()]

    assert run(30000, None) == [("l1", None), ("l1", "r1"), ("l1", "r2"), ("l2", "r2"), ("l2", "r3"),
                                (None, "x1"), (None, "r4"), (None, "r5"), ("l3", "r5"), ("y1", "x1")]
    both = run(30000, 30000)
    assert both[8] == ("l3", None) and both[9] == ("y1", None)
    none = run(None, None)
    assert none[6] == ("l2", "r4") and none[7] == ("l2", "r5")
