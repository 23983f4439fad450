"""Corpus operators against brute force, on small made-up texts."""

from __future__ import annotations

import os
import random
import textwrap
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from keyline.llm import (bpe, decontaminate, licenses, line_dedup, node_sets, quality_rules, repeats,
                         secret_scan, sharding, shingle_join, toxicity)

WORDS = "the of and shore lantern copper willow ridge seven harbour quiet amber falcon stone river".split()
SCHEMA = "doc_id bigint, text string, source string, doc string, line string, n string"


def sentence(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rnd = random.Random(5)
    shared = sentence(rnd, 12)
    base = sentence(rnd, 120)
    near = base.split()
    near[60] = "changed"
    own = [f"{sentence(rnd, 30)}\n{shared}\n{sentence(rnd, 5)}" for _ in range(8)]
    return [None, "", " \n\t", "one two", "One  TWO", base, base, " ".join(near), *own, "é" * 300, "ab" * 400,
            "x" * 50_000, sentence(rnd, 3000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Texts with other columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None if i % 3 else "h", "a", "b", "c") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_lines_stay_in_one_document(docs, texts):
    rows = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    holders = [i for i, t in enumerate(texts) if t and "\n" in t and len(t) > 10]
    assert [rows[i].n_dropped for i in holders] == [1] * 7 + [0]
    assert all(rows[i].text == "\n".join(texts[i].split("\n")[::2]) for i in holders[:-1])
    assert rows[0].text is None and rows[0].n_lines == 1 and rows[2].text == texts[2]
    assert rows[5].doc == "a" and rows[5].line == "b"


def test_repeats_match_every_window(docs, texts):
    length = 200
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    for row in repeats.cut_repeats(docs).collect():
        d = data[row.doc_id]
        covered = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                covered[k:k + length] = b"\1" * length
        assert bytes(row.kept) == bytes(b for b, c in zip(d, covered) if not c), row.doc_id


@pytest.mark.parametrize("words, percent, group", [(3, 90, 500), (5, 80, 500), (5, 80, 2)])
def test_similar_documents_match_all_pairs(docs, texts, words, percent, group, monkeypatch):
    monkeypatch.setattr(shingle_join, "GROUP", group)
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
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs, words=words, percent=percent).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_sets_are_made_once_for_each_wanted_document(spark, docs, texts):
    made = spark.sparkContext.accumulator(0)

    def shingles(text: str | None) -> np.ndarray:
        made.add(1)
        return shingle_join.shingles(text, 3)

    sets = {i: shingle_join.shingles(texts[i], 3) for i in (3, 7, 8)}
    wanted = spark.createDataFrame([(shingle_join.node_of(s), i) for i, s in sets.items()], "node bigint, first bigint")
    found = node_sets.sets_of(docs, "doc_id", "text", wanted, shingles, shingle_join.node_of).collect()
    assert {r.node: bytes(r.shingles) for r in found} == {shingle_join.node_of(s): s.tobytes() for s in sets.values()}
    assert made.value == len(sets)


def test_similar_sets_are_never_ruled_out():
    rnd = np.random.default_rng(4)
    for n in (9, 60, 127, 128, 700, 5000):
        base = np.unique(rnd.integers(0, 1 << 63, n, np.uint64))
        near = base[n // 5:]  # just similar enough
        for a, b in ((base, near), (near, base)):
            sketches = shingle_join.Sketches([len(a)], [shingle_join.sketch(a)])
            assert list(sketches.near(len(b), shingle_join.sketch(b), 80)) == [0]
        (left, spared), (right, _) = (shingle_join.part_hashes(x, 80) for x in (base, near))
        common = np.intersect1d(left, right)
        assert any((common % 2 == c).sum() > spared[c] for c in (0, 1))


def test_repeated_parts_across_batches_and_partitions():
    rows = [(1, 1), (2, 1), (2, 1), (2, 5), (3, 1), (4, 1), (4, 1), (5, 2), (5, 3), (6, 1)]
    for size in (1, 2, 3, 10):
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[i:i + size])], ["part", "node"])
                   for i in range(0, len(rows), size)]
        kept = [tuple(r.values()) for b in shingle_join._repeated_parts(iter(batches)) for r in b.to_pylist()]
        assert kept == [(1, 1), (2, 1), (2, 5), (5, 2), (5, 3), (6, 1)]


def test_benchmark_passages(spark, docs, texts):
    passage = " ".join(texts[5].split()[10:40]).upper()
    items = spark.createDataFrame([(7, passage), (7, passage), (None, "two"), (9, None), (10, "...")], "item_id bigint, text string")
    for limit in (1_000_000, 1):  # one table, and a table for each item
        rows = {r.doc_id: r for r in decontaminate.find_benchmark_text(docs, items, max_table_words=limit).collect()}
        assert (rows[5].n_hit, rows[5].items, rows[5].contaminated) == (30, ["7"], True)
        assert (rows[3].n_words, rows[3].n_hit, rows[3].items) == (2, 1, [])
        assert rows[0].n_words == 0 and not rows[0].contaminated


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_the_whole(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        encoder = bpe.load_encoder(f.read())
    rnd = random.Random(3)
    for alphabet in ("ab'sT,.!é", "a", "éE 'll<", "日本語。 ", "the and ing  \n"):
        text = "".join(rnd.choice(alphabet) for _ in range(1500))
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.encode(encoder.tokenizer, text, piece_chars=100) == whole
        assert encoder.pack(text) == bpe._packed(whole)


def test_shards_are_even_and_reproducible(spark):
    for n in (0, 1, 2, 17, 1000):
        rows = spark.range(n).withColumnRenamed("id", "k")
        found = sharding.shuffle_into_shards(rows, ["k"], shards=4).collect()
        slots = defaultdict(list)
        for r in found:
            slots[r.shard].append(r.slot)
        assert sum(map(len, slots.values())) == n
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert n < 4 or max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert sorted(found) == sorted(sharding.shuffle_into_shards(rows.repartition(3), ["k"], shards=4).collect())


def test_secrets_of_known_and_random_form(spark):
    # Made-up credentials.
    rnd = random.Random(1)
    key = "".join(rnd.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(64))
    rows = [(1, 'é API_key: "abc123" token:abc AKIA' + "Z" * 16), (2, f"see {key} here"), (3, "internationalisationofeverything " * 20), (4, None)]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[1] == [("assign", 2, 18), ("access", 30, 50)]
    assert found[2] == [("random", 4, 68)] and found[3] == [] and found[4] == []


def test_lexicon_accepts_one_edit():
    lexicon = toxicity.Lexicon(["scum", "moron", "worthless"], frozenset({"maroon"}))
    near = {"moron": 0, "morn": 1, "mor0n": 1, "moronn": 1, "amoron": 1, "wrthless": 1, "scum": 0}
    far = ["scam", "maroon", "mron1", "worth", "", "moronic"]
    assert {w: lexicon.match(w)[1] for w in near} == near
    assert [lexicon.match(w) for w in far] == [None] * len(far)
    assert lexicon.features('they called it "worthless" once')[2] > 0 == lexicon.features("you moron")[2]


def test_toxicity_is_learned(spark):
    rnd = random.Random(2)
    rows = [(sentence(rnd, 40) + (" grubworm" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.lexicon.terms == ["grubworm"]
    assert model.score("what a grubwurm of a river stone") > 0.5 > model.score("what a river") and 0 <= model.score(None) < 0.5


def test_toxic_terms_of_a_small_language_are_learned(spark):
    # Invented insults: one in most toxic texts, one in few.
    rnd = random.Random(3)
    rows = [(sentence(rnd, 20) + " grubworm", 1) for _ in range(200)]
    rows += [("der und die das schlammkopf", 1)] * 6 + [("der und die das", 0)] * 60
    rows += [(sentence(rnd, 20), 0) for _ in range(600)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.lexicon.terms == ["grubworm", "schlammkopf"]
    assert model.score("und der schlammkopf") > 0.5 > model.score("und der")


def test_quality_rules(docs, texts):
    rows = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert rows[0].n_words == 0 and not rows[0].kept and rows[5].kept
    assert quality_rules.text_stats("a b c d e | a b c d e\n\nx #é\nx #é") == (15, 17, 3, 1, 10)


def test_boilerplate_depletes_a_document(spark):
    rnd = random.Random(4)
    common = sentence(rnd, 30)
    rows = [(i, common + "\n" + " ".join(f"w{i}x{k}" for k in range(60 if i else 2)), "h") for i in range(60)]
    rows += [(100 + i, " ".join(f"copy{k}" for k in range(40)), "h") for i in range(60)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert not kept.pop(0) and all(kept.values())


def test_boilerplate_is_found_beside_other_boilerplate_and_copies(spark):
    rnd = random.Random(6)
    menu, footer, notice = (sentence(rnd, 30) for _ in range(3))
    rows = [(i, f"{menu}\n{' '.join(f'w{i}x{k}' for k in range(5))}\n{footer}", "menus") for i in range(60)]
    rows += [(100 + i, f"{notice}\nw{i} x{i}", "copies") for i in range(60)]
    rows += [(200 + i, f"{notice}\n" + " ".join(f"copy{k}" for k in range(40)), "copies") for i in range(180)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert {i for i, k in kept.items() if k} == set(range(200, 380))


def test_near_duplicate_stage_keeps_rows_without_id(spark):
    rnd = random.Random(8)
    one, two, three = (sentence(rnd, 60) for _ in range(3))
    rows = [(1, one), (2, one), (3, two), (3, two), (None, three), (None, one), (4, None)]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, one), (3, two), (None, three), (None, one), (4, None)])


def test_licences_are_inherited(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.py", "x"), ("a/b/d.py", "# Licensed under CC BY-NC 4.0."),
            ("e/f.py", None), ("a/b/x/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/b/x/y/z", "")]
    found = {r.path: (r.own_licence, r.licence, r.inherited_from) for r in licenses.find_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["a/b/c.py"] == (None, "MIT", "a") and found["a/b/d.py"][0] == "CC-BY-NC-4.0"
    assert found["e/f.py"] == (None, None, None) and found["a/b/x/y/z"] == (None, "Apache-2.0", "a/b/x")


def test_wrapped_licence_texts(spark):
    # Copyright lines are made up for the test.
    rows = [(f"{name}/COPYING", "Copyright (c) 2020 A. Nobody\n\n" + "\n\n".join(textwrap.fill(p, 60) for p in text.split("\n\n")))
            for name, text in licenses.full_texts()]
    names = [name for name, _ in licenses.full_texts()]
    header = textwrap.wrap(licenses.GNU_HEADER.format("program", "", 2), 50)
    rows += [(f"{name}/src/a.c", "int a;") for name in names]
    rows += [("MIT/b.py", "# b.py, a tool\n#\n# " + "\n# ".join(header) + "\n#\nimport os\n")]
    found = {r.path: r.licence for r in licenses.find_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {"GPL-2.0", "BSD-3-Clause", "MPL-2.0"} < set(names) and found.pop("MIT/b.py") == "GPL-2.0"
    assert found == {path: path.split("/")[0] for path in found}


def test_licence_identifiers_and_denials(spark):
    header = textwrap.fill(licenses.GNU_HEADER.format("program", "Affero", "3"), 60)
    rows = {"# SPDX-License-Identifier: Apache-2.0\nimport os": "Apache-2.0", "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
            "/* SPDX-License-Identifier: LGPL-2.1+ */": "LGPL-2.1", "# Copyright A. Nobody\n# SPDX-License-Identifier: MIT\n": "MIT",
            header: "AGPL-3.0", header.replace(" Affero", ""): "GPL-3.0", "# SPDX-License-Identifier: LicenseRef-Own": None,
            "This file is not licensed under the MIT License": None, "# This file is not\n# licensed under the MIT License.": None,
            "Not licensed under the GPL. Released under the MIT License.": "MIT"}
    files = spark.createDataFrame([(f"{i}/a.c", t) for i, t in enumerate(rows)], "path string, text string")
    found = {int(r.path.split("/")[0]): r.licence for r in licenses.find_licences(files).collect()}
    assert [found[i] for i in range(len(rows))] == list(rows.values())


def test_empty_tables(empty):
    for result in (line_dedup.drop_shared_lines(empty), repeats.cut_repeats(empty), shingle_join.similar_documents(empty),
                   quality_rules.judge_documents(empty), secret_scan.find_secrets(empty),
                   licenses.find_licences(empty, path_col="source")):
        assert result.count() == 0


def test_words_made_to_have_equal_weighted_sums(spark):
    # Thue-Morse words cancel out in sums of powers modulo 2**64.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    words = ["".join("ab"[b ^ flip] for b in bits) for flip in (0, 1)]
    found = shingle_join.similar_documents(spark.createDataFrame(list(enumerate(words)), "doc_id int, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(0, 0), (1, 1)}


def test_quality_keeps_a_column_named_lost(spark):
    rows = [(1, sentence(random.Random(1), 30), "h", "mine")]
    row = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id int, text string, source string, lost string")).first()
    assert row.lost == "mine" and row.kept
