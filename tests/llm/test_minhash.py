"""MinHash near duplicates against all pairs, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from keyline.llm import minhash

SCHEMA = "doc_id bigint, text string, node string, n string"


def expected(texts, words, percent):
    def of(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    sets = [of(t) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("aeioulnrst") for _ in range(4))
    base = [word() for _ in range(300)]
    chain = []  # each is close to the next, but not to those further on
    for _ in range(12):
        chain.append(" ".join(base))
        at = rnd.randrange(280)
        base[at:at + 12] = [word() for _ in range(12)]
    passage = " ".join(word() for _ in range(150))
    apart = [passage + " " + " ".join(word() for _ in range(60)) for _ in range(30)]
    changed = [a.replace(a.split()[200], "other") for a in apart[:3]]
    return [None, "", " \n", "one two", "One\tTWO", "x" * 40_000, *chain, *apart, *changed, chain[0].upper(), *[chain[3]] * 20]


@pytest.mark.parametrize("words, blocks", [(4, (4000, 1 << 20)), (5, (7, 900))])
def test_groups_match_all_pairs(spark, texts, monkeypatch, words, blocks):
    monkeypatch.setattr(minhash, "SIGNATURE_GROUP", blocks[0])
    monkeypatch.setattr(minhash, "SET_GROUP", blocks[1])
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs, words=words).collect()}
    assert found == expected(texts, words, 80)


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "a b c d e f", "", ""), (7, "a b c d e f", "", ""), (7, "other words here", "", ""), (9, "A b c d e f", "", ""), (None, None, "", "")]
    found = sorted(map(tuple, minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == sorted([(None, 2, None, True), (7, 2, 7, True), (7, 1, 7, True), (9, 2, 7, False), (None, 0, None, True)], key=str)
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signatures_agree_as_sets_do():
    rnd = np.random.default_rng(2)
    for n in (50, 3000):
        base = np.unique(rnd.integers(0, 1 << 63, n, np.uint64))
        near = base[n // 5:]
        a, b = (np.frombuffer(minhash.signature(minhash.minima(s)), np.uint8) for s in (base, near))
        assert abs(np.mean(a == b) - 0.8) < 0.12 and np.count_nonzero(a == b) >= minhash.least_agreement(80)
        assert set(minhash.band_hashes(minhash.minima(base)).tolist()) & set(minhash.band_hashes(minhash.minima(near)).tolist())
