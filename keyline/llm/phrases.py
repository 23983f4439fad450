"""Phrases whose words occur together more often than by chance.

Every word of the corpus begins a suffix of the text, cut off after a few words
or where it can no longer be frequent. Suffixes are partitioned by the words
they begin with into groups that fit into memory, and each group builds its part
of the suffix tree on its own: from the deepest nodes up, each passes its total
to its parent. A node's total is the number of times that its phrase occurs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.rolling import Pieces, mix
from keyline.llm.rowwise import show_package_to_tasks

GROUP_SUFFIXES = 1 << 18  # occurrences that a group of the tree may hold
CHUNK_BYTES = 1 << 21  # of text looked at in one go
HELD = 1 << 19  # distinct suffixes that a task counts before it passes them on
PAIR_COUNTERS = 1 << 22
COUNTER_ROW = 1 << 14
SLICES = 256  # of a language's phrases, so that no task has all of them
PIECE_ENDS, GAPS = np.zeros(256, bool), np.zeros(256, bool)
PIECE_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
GAPS[list(b" \t.,;:!?\n\x0b\x0c\r")] = True


class Words:
    """The words of one chunk of text, and which neighbours share a piece."""

    def __init__(self, text: bytes, language: str):
        self.text = text
        data = np.frombuffer(text, np.uint8)
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = GAPS[data]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        piece = np.cumsum(PIECE_ENDS[data])[self.starts]
        self.together = piece[1:] == piece[:-1]
        hashes = Pieces(data).hashes(self.starts, self.ends)
        salt = np.frombuffer(language.encode().ljust(8)[:8], np.uint64)
        pairs = mix(hashes[:-1] * np.uint64(0x9FB21C651E98DF25) + hashes[1:] + salt)
        self.pairs = (pairs % np.uint64(PAIR_COUNTERS)).astype(np.int64)

    def suffixes(self, frequent: np.ndarray, most_words: int) -> list[str]:
        """For each word the suffix that it begins, up to the first pair of
        words that is not frequent."""
        goes_on = np.append(self.together & frequent[self.pairs], False)
        last = np.arange(len(self.starts))
        on = goes_on
        for k in range(1, most_words):
            last += on
            on = on & np.append(goes_on[k:], np.zeros(k, bool))[:len(on)]
        stops, text = self.ends[last], self.text
        found = [text[a:b].decode() for a, b in zip(self.starts.tolist(), stops.tolist())]
        # Words are one blank apart, but for a few.
        wide = np.append(0, np.cumsum(np.append(self.starts[1:] - self.ends[:-1] - 1, 0)))
        for i in np.flatnonzero(wide[last] != wide[np.arange(len(last))]).tolist():
            found[i] = " ".join(w for w in found[i].split(" ") if w)
        return found


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """Language and words of all texts, with many short texts in a chunk."""
    for batch in batches:
        texts = defaultdict(list)
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if text:
                texts[language].append(text.encode().lower().replace(b"\t", b" "))
        for language, own in texts.items():
            held, size = [], 0
            for k, text in enumerate(own):
                held.append(text)
                size += len(text)
                if size > CHUNK_BYTES or k == len(own) - 1:
                    words = Words(b"\n".join(held), language)
                    if len(words.starts):
                        yield language, words
                    held, size = [], 0


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's counters of word pairs, in rows of ``COUNTER_ROW``. Pairs whose
    hashes agree share a counter."""
    counters = np.zeros(PAIR_COUNTERS, np.int32)
    held = []
    for _, words in chunks(batches):
        held.append(words.pairs[words.together])
        if sum(map(len, held)) > PAIR_COUNTERS:
            counters += np.bincount(np.concatenate(held), minlength=PAIR_COUNTERS).astype(np.int32)
            held = []
    if held:
        counters += np.bincount(np.concatenate(held), minlength=PAIR_COUNTERS).astype(np.int32)
    for k, row in enumerate(counters.reshape(-1, COUNTER_ROW)):
        if row.any():
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([row.tobytes()])], ["part", "counters"])


def reached_by(limits: list[int]):
    """Adds up counters and says which of them reach each of the limits."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(COUNTER_ROW, np.int64))
        for batch in batches:
            for part, counters in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[part] += np.frombuffer(counters, np.int32)
        for part, row in totals.items():
            bits = [[np.packbits(row >= limit).tobytes() for limit in limits]]
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([int(row.sum())]), pa.array(bits, pa.list_(pa.binary()))],
                                             ["part", "n", "bits"])
    return add_up


def subtree(leaves: pa.Table, most_words: int, min_count: int) -> pa.Table:
    """Nodes of one group's tree with their totals: the phrases that can be
    frequent. Nodes of one word and the root, which has no words, may go on in
    other groups, and so may all nodes of a suffix marked as ``dealt``."""
    keys = ["lang", "dealt", "phrase"]
    depths = pc.add(pc.count_substring(leaves["phrase"], " "), 1)
    below, found = None, []
    for depth in range(most_words, -1, -1):
        level = leaves.filter(pc.equal(depths, depth)).select([*keys, "n"])
        if below is not None:
            level = pa.concat_tables([level, below])
        nodes = level.group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"])
        whole = pc.and_(pc.invert(nodes["dealt"]), depth > 1)
        found.append(nodes.filter(pc.or_(pc.invert(whole), pc.greater_equal(nodes["n"], min_count))))
        parents = pc.replace_substring_regex(nodes["phrase"], "(^| )[^ ]*$", "")
        below = nodes.set_column(2, "phrase", parents)
    return pa.concat_tables(found).select(["lang", "phrase", "n"])


def frequent_phrases(texts: DataFrame, most_words: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n``, its number of occurrences, for phrases of
    up to ``most_words`` words found ``min_count`` times. The empty phrase
    counts all words. ``texts`` has the columns ``lang`` and ``text``."""
    show_package_to_tasks()
    spark = texts.sparkSession
    pairs = (texts.mapInArrow(count_pairs, "part bigint, counters binary").repartition("part")
             .mapInArrow(reached_by([min_count, GROUP_SUFFIXES]), "part bigint, n bigint, bits array<binary>").collect())
    # Two bits for each counter, however large the corpus.
    reached = np.zeros((2, PAIR_COUNTERS // COUNTER_ROW, COUNTER_ROW // 8), np.uint8)
    for row in pairs:
        reached[:, row.part] = [np.frombuffer(b, np.uint8) for b in row.bits]
    reached = spark.sparkContext.broadcast(reached)
    groups = 1 + sum(row.n for row in pairs) // GROUP_SUFFIXES

    def cut_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, crowded = (np.unpackbits(b).astype(bool) for b in reached.value)
        counts: dict[tuple[str, bool], Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (language, dealt), found in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found)), pa.array([dealt] * len(found)), pa.array(found.keys(), pa.string()),
                     pa.array(found.values(), pa.int64())], ["lang", "dealt", "phrase", "n"])
            counts.clear()

        for language, words in chunks(batches):
            found = words.suffixes(frequent, most_words)
            dealt = np.flatnonzero(words.together & crowded[words.pairs]).tolist()
            if dealt:
                counts[language, True].update([found[i] for i in dealt])
                for i in reversed(dealt):
                    del found[i]
            counts[language, False].update(found)
            if sum(map(len, counts.values())) > HELD:
                yield from rows()
        yield from rows()

    # Suffixes go to groups by their first two words; those of a pair that fills
    # a group alone are dealt out by all their words.
    prefix = F.when(F.col("dealt"), F.col("phrase")).otherwise(F.substring_index("phrase", " ", 2))
    nodes = (texts.mapInArrow(cut_suffixes, "lang string, dealt boolean, phrase string, n bigint")
             .groupBy(F.pmod(F.xxhash64("lang", prefix), F.lit(groups)).alias("group"))
             .applyInArrow(lambda leaves: subtree(leaves, most_words, min_count), "lang string, phrase string, n bigint"))
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = 5,
                 min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their words attract each other.

    Words are runs without blanks inside pieces, which end at ``.,;:!?`` and line
    breaks; ASCII case is ignored. A phrase has two to ``most_words`` words of
    one piece and occurs ``a >= min_count`` times. Cut in two, its parts occur
    ``l`` and ``r`` times, and of the language's ``n`` words the score is
    ``floor(1000 * a * n / (l * r))``; the cut with the least score counts, the
    first one on ties. A phrase that only occurs inside one longer phrase is
    left out. Ranks follow score and ``a``, falling, then the phrase's bytes.

    Texts without a language form the language ``und``; a null text has no
    words. Rows that repeat each count.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    known = frequent_phrases(texts, most_words, min_count).checkpoint()
    phrases = known.where(F.col("phrase").contains(" ")).withColumnRenamed("n", "a")
    words = F.split("phrase", " ")

    def part(first: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice(words, first, length), " ")

    cuts = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(
        k.alias("k"), part(1, k).alias("left"), part(k + 1, F.size(words) - k).alias("right")))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    score = F.call_function("div", exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)"), exact["l"] * exact["r"])

    def counts(of: str, name: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(of), F.col("n").alias(name))

    scored = (phrases.select("lang", "phrase", "a", F.inline(cuts)).join(counts("left", "l"), ["lang", "left"])
              .join(counts("right", "r"), ["lang", "right"])
              .withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(SLICES)))
              .join(known.where("phrase = ''").select("lang", "n", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SLICES - 1))).alias("slice")),
                    ["lang", "slice"])
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    # If any longer phrase occurs as often, so does one with a single word more.
    inside = (phrases.where(F.size(words) > 2)
              .select("lang", "a", F.explode(F.array(part(1, F.size(words) - 1), part(2, F.size(words) - 1))).alias("phrase")).distinct())
    own = scored.join(inside, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # First within slices of a language, so that no task ranks all of one.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    slices = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))).orderBy(*order)
    best = own.withColumn("rank", F.row_number().over(slices)).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
