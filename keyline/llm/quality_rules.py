"""Quality rules: text statistics and depletion by lines common to a host.

A host's boilerplate is found by hashing normalised lines and counting the
distinct documents of the host that hold each one. Lines above the limits are
taken out, and documents with too little left are rejected.
"""

from __future__ import annotations

from collections import Counter
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.rolling import as_bytes, sequence_hashes, word_bounds, word_hashes
from keyline.llm.rowwise import row_function

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ADDED = (*STATS, "n_boilerplate_words", "base_failed", "kept")
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
WINDOW = 5


def text_stats(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and the words that
    lie in a run of five words found at least twice in the text."""
    data = as_bytes(text)
    n_words = len(word_bounds(data)[0])
    space = (data == 32) | ((data >= 9) & (data <= 13))
    word_chars = np.count_nonzero(~space & ((data & 0xC0) != 0x80))
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    _, which, counts = np.unique(sequence_hashes(word_hashes(data), WINDOW),
                                 return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(counts[which] > 1)
    hit = np.zeros(n_words, bool)
    for i in range(WINDOW):
        hit[repeated + i] = True
    return (n_words, int(word_chars), int(np.isin(data, SYMBOLS).sum()),
            len(lines) - len(set(lines)), int(np.count_nonzero(hit)))


def text_lines(text: str | None) -> list[dict]:
    """Each distinct line with its number of words, and a hash of all lines."""
    lines = [b" ".join(words) for line in (text or "").encode().lower().split(b"\n") if (words := line.split())]
    whole = int.from_bytes(blake2b(b"\n".join(lines), digest_size=8).digest(), "big", signed=True)
    return [{"whole": whole, "line": blake2b(line, digest_size=16).digest(), "words": n * (line.count(b" ") + 1)}
            for line, n in Counter(lines).items()]


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", min_words: int = 10, max_repeat_pct: int = 20,
                    min_docs: int = 50, min_left_pct: int = 20) -> DataFrame:
    """Documents with their statistics and whether they are worth keeping.

    A line is boilerplate of its host if more than ``min_docs`` distinct
    documents there hold it. Copies of a text, but for case and spacing, count
    as one document, so mirrored texts do not deplete each other; removing them
    is left to deduplication. Texts that differ in a word count each.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_pct`` percent of them in repeated runs of five. ``kept``: not
    failed, and boilerplate leaves at least ``min_words`` words and
    ``min_left_pct`` percent of all words.

    The columns in ``ADDED`` are added and replace columns of these names. A
    null text has no words and fails. Documents without a host form a host of
    their own. Rows that repeat an id count as one document; rows without an
    id have no boilerplate.
    """
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("doc"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                     F.inline(row_function(text_lines, "array<struct<whole: bigint, line: binary, words: int>>")(
                         F.col(text_col)))))
    common = (lines.groupBy("host", "line")
              .agg(F.count_distinct("whole").alias("texts")).where(F.col("texts") > min_docs)
              .select("host", "line"))
    lost = (lines.join(common, ["host", "line"]).groupBy("doc", "host", "line").agg(F.max("words").alias("words"))
            .groupBy("doc").agg(F.sum("words").alias("lost")))

    stats = row_function(text_stats, f"struct<{', '.join(f'{c}: bigint' for c in STATS)}>")
    d = docs.drop(*ADDED)
    own = d.columns
    d = d.withColumn("__stats", stats(F.col(text_col)))
    n_words, lost_words = F.col("__stats.n_words"), F.coalesce(lost["lost"], F.lit(0))
    failed = (n_words < min_words) | (100 * F.col("__stats.n_repeat_words") > max_repeat_pct * n_words)
    left = n_words - lost_words
    return (d.join(lost, d[id_col] == lost["doc"], "left")
            .select(*[d[c] for c in own], *[F.col(f"__stats.{c}") for c in STATS],
                    lost_words.alias("n_boilerplate_words"), failed.alias("base_failed"),
                    F.when(failed, False).otherwise((left >= min_words) & (100 * left >= min_left_pct * n_words))
                    .alias("kept")))
