"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon is a trie. A Levenshtein automaton runs through it together with
each word and accepts words within one edit of a term. Words around a match
tell quotation from abuse, and a logistic model turns the counts into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.rowwise import row_function

MIN_TERM = 4  # letters of a lexicon term
MIN_FUZZY = 5  # letters of a term that may be misspelled
MAX_ROWS = 20_000  # labelled rows that a model is fitted on
MET_WORDS = 300_000
CONTEXT = 4  # words looked at on either side of a match
OUTER = " \t\r\n.,;:!?#$%&*|()[]{}<>/\\-_=+~^`'\"“”‘’«»…"
QUOTES = frozenset("\"“”«»")
# Words that report what someone else said.
REPORTING = frozenset("said says say called calls wrote writes quote quoted quotes word words term "
                      "sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
# Words that address the reader.
ADDRESS = frozenset("you your you're du dich dein ihr tu toi ton vous tú usted eres".split())


class Lexicon:
    """Terms in a trie, with a lazily built automaton for words near them."""

    def __init__(self, terms: list[str], ordinary: frozenset[str] = frozenset()):
        self.terms = sorted(terms)
        self.ordinary = ordinary  # words near a term that are words of their own

    @cached_property
    def _trie(self) -> tuple[list[dict[str, int]], dict[int, str]]:
        children: list[dict[str, int]] = [{}]
        ends = {}
        for term in self.terms:
            node = 0
            for char in term:
                if char not in children[node]:
                    children[node][char] = len(children)
                    children.append({})
                node = children[node][char]
            ends[node] = term
        return children, ends

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "ordinary": self.ordinary}

    def _closed(self, states: dict[int, int]) -> frozenset:
        """States (trie node, edits so far) with letters of terms left out."""
        children, _ = self._trie
        for node, edits in list(states.items()):
            if not edits:
                for child in children[node].values():
                    states.setdefault(child, 1)
        return frozenset(states.items())

    @cached_property
    def _start(self) -> frozenset:
        return self._closed({0: 0})

    @cached_property
    def _steps(self) -> dict:
        return {}

    @cached_property
    def _met(self) -> dict[str, int | None]:
        """Edits to the nearest term, for the words of the latest texts."""
        return {}

    def _step(self, states: frozenset, char: str) -> frozenset:
        children, _ = self._trie
        after: dict[int, int] = {}
        for node, edits in states:
            if char in children[node]:
                child = children[node][char]
                after[child] = min(edits, after.get(child, 1))
            if not edits:  # a letter too many, or another letter
                for other in (node, *children[node].values()):
                    after.setdefault(other, 1)
        return self._closed(after)

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term within one edit and the number of edits."""
        states, steps = self._start, self._steps
        for char in word:
            key = states, char
            after = steps.get(key)
            if after is None:
                after = steps[key] = self._step(states, char)
            if not after:
                return None
            states = after
        _, ends = self._trie
        found = [(edits, ends[node]) for node, edits in states
                 if node in ends and (not edits or len(ends[node]) >= MIN_FUZZY)]
        if not found:
            return None
        edits, term = min(found)
        return None if edits and word in self.ordinary else (term, edits)

    def features(self, text: str | None) -> list[float]:
        """Matches spelled right and wrong, those quoted, those that address
        the reader, and the share of matches among all words."""
        raw = (text or "").lower().split()
        met = self._met
        if len(met) > MET_WORDS:
            met.clear()
        matches = {}
        for word in set(raw):
            if word not in met:
                found = self.match(word.strip(OUTER))
                met[word] = found and found[1]
            if met[word] is not None:
                matches[word] = met[word]
        counts = [0.0] * 4
        if matches:
            for i, word in enumerate(raw):
                if word in matches:
                    near = raw[max(0, i - CONTEXT):i + CONTEXT + 1]
                    bare = {w.strip(OUTER) for w in near}
                    opened = any(w[0] in QUOTES for w in near[:CONTEXT + 1])
                    closed = any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in near[-CONTEXT - 1:])
                    quoted = bool(bare & REPORTING) or opened and closed
                    counts[2 if quoted else matches[word]] += 1
                    counts[3] += bool(bare & ADDRESS)
        return [math.log1p(c) for c in counts] + [math.log1p(100 * sum(counts[:3]) / max(1, len(raw)))]


def distinct_words(text: str | None) -> set[str]:
    return {w for word in set((text or "").lower().split()) if len(w := word.strip(OUTER)) >= MIN_TERM}


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic model with a ridge penalty, intercept first."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [penalty] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


class ToxicityModel:
    def __init__(self, lexicon: Lexicon, weights: np.ndarray):
        self.lexicon = lexicon
        self.weights = weights

    def score(self, text: str | None) -> float:
        z = self.weights[0] + float(np.dot(self.weights[1:], self.lexicon.features(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))

    def column(self, docs: DataFrame, text: Column) -> Column:
        """The score of each text, from 0 to 1; a null text is an empty one."""
        model = docs.sparkSession.sparkContext.broadcast(self)
        return row_function(lambda t: model.value.score(t), "double")(text)


def labels_to_learn_from(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic",
                         max_rows: int = MAX_ROWS) -> DataFrame:
    """At most ``max_rows`` rows labelled 0 or 1, those whose ids have the
    least hashes. So few can be sent to every task to find their texts."""
    return (labels.where(F.col(label_col).isin(0, 1)).orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
            .select(id_col, label_col))


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", min_texts: int = 5,
          min_ratio: float = 10.0, min_evidence: float = 15.0) -> ToxicityModel:
    """Learn lexicon and weights from a bounded number of labelled texts.

    Terms are words in at least ``min_texts`` toxic texts that are ``min_ratio``
    times as common there as in the others, with a likelihood ratio (G-test) of
    at least ``min_evidence``. None of these grows with the number of texts, so
    a language with few texts has its terms too. Without labelled rows every
    score is one half.
    """
    texts = labelled.select(F.col(text_col), F.col(label_col).cast("int")).checkpoint()
    n = Counter({bool(label): count for label, count in texts.groupBy(label_col).count().collect()})
    if not sum(n.values()):
        return ToxicityModel(Lexicon([]), np.zeros(6))

    words = row_function(lambda t: list(distinct_words(t)), "array<string>")
    counted = (texts.select(F.col(label_col).alias("label"), F.explode(words(F.col(text_col))).alias("word"))
               .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")))
    toxic, other = F.col("toxic"), F.col("other")
    ratio = (toxic / max(1, n[True])) / ((other + 0.5) / max(1, n[False]))
    share = (toxic + other) / sum(n.values())
    evidence = 2 * (toxic * F.log(toxic / max(1, n[True]) / share)
                    + F.when(other > 0, other * F.log(other / max(1, n[False]) / share)).otherwise(0))
    terms = [r.word for r in counted.where((toxic >= min_texts) & (ratio >= min_ratio) & (evidence >= min_evidence))
             .select("word").collect()]

    # A word near a term that other texts use as well is a word of its own.
    lexicon = Lexicon(terms)
    near = row_function(lambda t: [w for w in distinct_words(t) if (m := lexicon.match(w)) and m[1]], "array<string>")
    ordinary = (texts.where(F.col(label_col) == 0).select(F.explode(near(F.col(text_col))).alias("word"))
                .distinct().collect())
    lexicon = Lexicon(terms, frozenset(r.word for r in ordinary))

    features = row_function(lexicon.features, "array<double>")
    rows = texts.select(features(F.col(text_col)), F.col(label_col)).collect()
    return ToxicityModel(lexicon, fit_logistic(np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)))
