"""Search of documents for passages of benchmark items.

Every run of 13 item words is a pattern. Patterns are sought with shift
tables: the last words under the window tell how far it may move without
missing a pattern. Where the shift is nought, the patterns that end in these
words are compared with the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.rowwise import row_function

WINDOW = 13
BLOCK = 3
ADDED = ("n_words", "n_hit", "items", "contaminated")
# Lower-cases A-Z and blanks out what is neither an ASCII letter or digit nor
# outside ASCII.
_TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


class PatternTable:
    """Shift table and suffix buckets for patterns of one length in words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(BLOCK, length)
        self.furthest = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = defaultdict(dict)

    def add(self, pattern: tuple, item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block:end]
            self.shifts[block] = min(self.shifts.get(block, self.furthest), self.length - end)
        self.buckets[pattern[-self.block:]].setdefault(pattern, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start of each occurrence and the items that hold its words."""
        end = self.length
        while end <= len(words):
            block = tuple(words[end - self.block:end])
            shift = self.shifts.get(block, self.furthest)
            if not shift:
                found = self.buckets[block].get(tuple(words[end - self.length:end]))
                if found:
                    yield end - self.length, found
            end += shift or 1


def build_tables(items: list[tuple[str | None, list[bytes]]]) -> list[PatternTable]:
    """One table for each pattern length; items shorter than the window are
    one pattern each."""
    tables: dict[int, PatternTable] = {}
    for item, words in items:
        length = min(WINDOW, len(words))
        table = tables.setdefault(length, PatternTable(length))
        for start in range(len(words) - length + 1):
            table.add(tuple(words[start:start + length]), item)
    return list(tables.values())


def item_groups(items: DataFrame, id_col: str, text_col: str, max_words: int) -> Iterator[list]:
    """Items that have words, in groups of about ``max_words`` words."""
    group, size = [], 0
    for item, text in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        if words := words_of(text):
            group.append((item, words))
            size += len(words)
            if size >= max_words:
                yield group
                group, size = [], 0
    yield group


def find_benchmark_text(docs: DataFrame, items: DataFrame, text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text",
                        min_hit_pct: int = 5, max_table_words: int = 1_000_000) -> DataFrame:
    """Documents with the benchmark text found in them.

    Added, replacing columns of these names: ``n_words``; ``n_hit``, the words
    inside any occurrence; ``items``, the sorted ids of items with occurring
    patterns; and ``contaminated``, true if at least ``min_hit_pct`` percent
    of the words (and one at least) are hit.

    Tables of at most ``max_table_words`` item words are sent to the tasks. A
    larger benchmark is searched for group by group, with a checkpoint between
    the groups. A null text has no words. An item without an id still marks
    words but is not listed; repeated items are found as one.
    """
    own = [c for c in docs.columns if c not in ADDED]
    docs = docs.select(*own, F.lit(None).cast("struct<n_words: bigint, hit: array<int>, items: array<string>>").alias("__found"))

    for k, group in enumerate(item_groups(items, item_id_col, item_text_col, max_table_words)):
        tables = docs.sparkSession.sparkContext.broadcast(build_tables(group))

        def search(text: str | None, before: dict | None, tables=tables) -> tuple[int, list[int], list[str]]:
            words = words_of(text)
            hit, found = (set(before["hit"]), set(before["items"])) if before else (set(), set())
            for table in tables.value:
                for start, ids in table.find(words):
                    hit.update(range(start, start + table.length))
                    found |= ids
            return len(words), list(hit), sorted(found - {None})

        if k:
            docs = docs.checkpoint()
        docs = docs.withColumn("__found", row_function(
            search, "struct<n_words: bigint, hit: array<int>, items: array<string>>")(F.col(text_col), F.col("__found")))

    n_words, n_hit = F.col("__found.n_words"), F.size("__found.hit").cast("bigint")
    return docs.select(*own, n_words.alias("n_words"), n_hit.alias("n_hit"), F.col("__found.items").alias("items"),
                       ((n_hit > 0) & (100 * n_hit >= min_hit_pct * n_words)).alias("contaminated"))
