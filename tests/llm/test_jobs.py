"""Every corpus job and the whole pipeline against plain Python, on the odd rows."""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from test_phrases import expected as expected_phrases
from test_whitening import check as check_whitening
from tokenizers import Tokenizer

import corpus_pipeline
from keyline.llm import jobs

LOWER = {i: i + 32 for i in range(65, 91)}
SPACE = " \t\n\x0b\x0c\r"


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def without_shared_lines(texts: dict) -> dict:
    """Lines of each text, and those that stay."""
    lines = {i: [(line.strip(SPACE).translate(LOWER), line) for line in (t or "").split("\n")] for i, t in texts.items()}
    holders = defaultdict(set)
    for i, found in lines.items():
        for key, _ in found:
            if len(key) >= 40:
                holders[key].add(i)
    return {i: (found, [line for key, line in found if len(holders[key]) < 5 or max(holders[key]) == i])
            for i, found in lines.items()}


def groups(texts: dict, n: int, percent: int) -> dict:
    """Size of each text's set of ``n``-word shingles and the least id it reaches."""
    sets = {}
    for i, text in texts.items():
        w = words((text or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    above = {i: i for i in sets}

    def top(i: int) -> int:
        while above[i] != i:
            i = above[i]
        return i

    order = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for k, a in enumerate(order):
        for b in order[k + 1:]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            x, y = top(a), top(b)
            if x != y and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                above[max(x, y)] = min(x, y)
    return {i: (len(s), top(i)) for i, s in sets.items()}


def benchmark_hits(texts: dict, items: list[dict]) -> dict:
    """Number of words, words hit, and items found in each text."""
    def item_words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-/:-`{-\x7f]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for item in items:
        w = item_words(item["text"])
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k:k + 13])].add(str(item["item_id"]))
    lengths, out = {len(w) for w in windows}, {}
    for i, text in texts.items():
        w, hit, found = item_words(text), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                if (window := tuple(w[k:k + n])) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[window]
        out[i] = len(w), len(hit), sorted(found)
    return out


def coded(text: str | None) -> tuple[int, str, str]:
    """Number of tokens, and digests of the ids and of what they decode to."""
    ids = tokenizer().encode(text or "", add_special_tokens=False).ids
    return len(ids), digest(array("I", ids).tobytes()), digest(tokenizer().decode(ids, skip_special_tokens=False))


def tokenizer(known: list = []) -> Tokenizer:
    if not known:
        known.append(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
        known[0].no_truncation()
        known[0].no_padding()
    return known[0]


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def folder():
    return f"{os.environ['TEST_DATA_DIR']}/odd"


@pytest.fixture(scope="module")
def texts(folder):
    return {r["doc_id"]: r["text"] for r in table(folder, "documents")}


def result(frame) -> dict:
    """Rows by document id, which none repeats."""
    rows = frame.collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_shared_lines(spark, folder, texts):
    want = {i: (len(lines), len(lines) - len(left), digest("\n".join(left)))
            for i, (lines, left) in without_shared_lines(texts).items()}
    assert result(jobs.deduplicated_lines(spark, folder)) == want


def test_toxicity(spark, folder, texts):
    found = result(jobs.document_toxicity(spark, folder))
    assert found.keys() == texts.keys()
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.5)


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"  # smaller tables hold out a handful of toxic texts
    found = result(jobs.document_toxicity(spark, folder))
    held = [(r["toxic"], found[r["doc_id"]][2]) for r in table(folder, "labels") if found[r["doc_id"]][0]]
    assert sum(a and b for a, b in held) >= 0.8 * sum(a for a, _ in held) > 0
    assert sum(b and not a for a, b in held) <= 0.02 * len(held)


def test_shards(spark, folder, texts):
    found, slots = result(jobs.document_shards(spark, folder)), defaultdict(list)
    for size, crc, law, shard, slot, grown in found.values():
        slots[shard].append(slot)
        assert law == "rows" and grown is None
    assert {i: r[:2] for i, r in found.items()} == {i: (len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t in texts.items()}
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_repeated_passages(spark, folder, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    starts = {i: [hash(d[k:k + 200]) for k in range(len(d) - 199)] for i, d in data.items()}
    seen, want = Counter(h for found in starts.values() for h in found), {}
    for i, d in data.items():
        covered = bytearray(len(d))
        for k, h in enumerate(starts[i]):
            if seen[h] > 1:
                covered[k:k + 200] = b"\1" * 200
        want[i] = (len(d), sum(covered), len(re.findall(b"\1+", covered)), digest(bytes(b for b, c in zip(d, covered) if not c)))
    assert result(jobs.repeated_passages(spark, folder)) == want


def test_similar_documents(spark, folder, texts):
    assert result(jobs.similar_documents(spark, folder)) == groups(texts, 3, 90)


def test_near_duplicates(spark, folder, texts):
    assert result(jobs.near_duplicates(spark, folder)) == {i: (n, c, c == i) for i, (n, c) in groups(texts, 4, 80).items()}


def test_benchmark_contamination(spark, folder, texts):
    want = {i: (n, hit, len(items), digest(",".join(items)), hit > 0 and 20 * hit >= n)
            for i, (n, hit, items) in benchmark_hits(texts, table(folder, "benchmark")).items()}
    assert result(jobs.benchmark_contamination(spark, folder)) == want


def test_secrets(spark, folder, texts):
    kinds = [("assign", r"(?ai:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 6),
             ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    found = result(jobs.document_secrets(spark, folder))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern, least) in enumerate(kinds)
                 for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
        base = [s for *_, s in sorted(spans)]
        assert found[i][:4] == (*[sum(k == j for _, k, _ in spans) for j in range(3)], digest(",".join(base))), i
        assert set(base) <= set(found[i][4].split(","))


def test_tokens(spark, folder, texts):
    assert result(jobs.token_round_trip(spark, folder)) == {i: coded(t) for i, t in texts.items()}


def test_quality(spark, folder, texts):
    found = {r.doc_id: r for r in jobs.document_quality(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        w, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        starts = defaultdict(list)
        for k in range(len(w) - 4):
            starts[tuple(w[k:k + 5])].append(k)
        repeated = len({k + j for s in starts.values() if len(s) > 1 for k in s for j in range(5)})
        failed = len(w) < 10 or 100 * repeated > 20 * len(w)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated, failed), i
        assert not (failed and r.kept)


def test_phrases(spark, folder):
    rows = [(r["text"], r["lang"]) for r in table(folder, "documents")]
    found = jobs.common_phrases(spark, folder).collect()
    assert found and sorted(map(tuple, found)) == expected_phrases(rows, 100, 2000)


def test_whitening(spark, folder):
    known = {r["vec_id"]: r["embedding"] for r in table(folder, "embeddings")
             if r["embedding"] and all(c is not None and abs(c) < float("inf") for c in r["embedding"])}
    assert check_whitening(jobs.whitened_embeddings(spark, folder).collect(), list(known.values()), list(known)) == 4


def test_whole_pipeline(spark, folder, texts):
    good = {r.doc_id for r in jobs.document_quality(spark, folder).where("kept").collect()}
    left = {i: "\n".join(lines) for i, (_, lines) in without_shared_lines({i: texts[i] for i in good}).items()}
    first = {i: left[i] for i, (_, least) in groups(left, 5, 80).items() if i == least}
    hits = benchmark_hits(first, table(folder, "benchmark"))
    want = {i: (t, *coded(t)) for i, t in first.items() if not (0 < hits[i][1] and 20 * hits[i][1] >= hits[i][0])}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(rows) == len(want) < len(first) < len(good)
    assert {r.doc_id: (r.text, r.n_tokens, digest(bytes(r.token_ids)), digest(r.decoded))
            for r in rows} == want
