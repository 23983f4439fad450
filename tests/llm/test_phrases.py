"""Phrase mining against counts of every phrase, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from keyline.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n string"


def expected(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        n, scored = totals[lang], []
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        inside = {(part, a) for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  for part in [p[i:i + k]]}
        for p, a in often.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(9)
    words = "the of Sea\x01 sea, stone éÉ shore. quiet amber a b".split(" ")
    text = lambda n: "".join(rnd.choices(words, range(11, 0, -1))[0] + rnd.choice([" "] * 9 + ["  ", "\t", "\n"]) for _ in range(n))
    made = [(text(rnd.randrange(120)), rnd.choice(["en", "en", "de", None, ""])) for _ in range(150)]
    return made + [(None, "en"), ("", "en"), (" .\n", "fr"), ("one", "xx"), ("deep blue sea " * 500, "en")] + [made[0]] * 9


@pytest.mark.parametrize("group", [1 << 18, 60])  # with 60, common pairs are dealt out
@pytest.mark.parametrize("min_count, top", [(3, 2000), (12, 7)])
def test_phrases_match_full_counts(spark, rows, monkeypatch, group, min_count, top):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    docs = spark.createDataFrame([(i, t, lang, "x", "y") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    found = phrases.collocations(docs, min_count=min_count, top=top).collect()
    assert sorted(map(tuple, found)) == expected(rows, min_count, top)


def test_products_beyond_64_bits(spark, monkeypatch):
    n = 4 * 10 ** 12
    known = [("en", "", n), ("en", "a", n // 2), ("en", "b", n // 3), ("en", "a b", n // 4)]
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: spark.createDataFrame(known, "lang string, phrase string, n bigint"))
    row = phrases.collocations(spark.createDataFrame([], SCHEMA)).first()
    assert row.score == 1000 * (n // 4) * n // ((n // 2) * (n // 3))


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
