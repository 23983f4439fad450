"""Removal of byte strings that occur more than once in a corpus.

A string of ``length`` bytes (a window) is repeated if it also starts anywhere
else. Writing down every window would take many times the corpus, so windows
are settled in groups. All windows with the same least hash of a short gram
stand around one anchor; equal windows have equal anchors at equal distance.
For the windows of a group, the bytes that all of them share tell whether any
can be repeated, and the bytes that they cover together whether all are.
Groups for which neither settles it are split, down to single windows. These
lie at the ends of repeated passages only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.rolling import Pieces, as_bytes, mix
from keyline.llm.rowwise import row_function

GRAM = 64
CHUNK = 1 << 20  # windows handled at once, which bounds memory for long texts
CELL = 12  # windows of a group after the first split


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:len(values) - step], values[step:])
        size += step
    return values


def anchored_groups(text: str | None, length: int) -> Iterator[dict]:
    """The windows of a text in groups around anchors.

    ``first`` and ``n`` are the first start and the number of windows,
    ``reach`` the way from the first start to the gram, ``shared`` its hash and ``whole`` the
    hash of all bytes that the windows cover.
    """
    everything = as_bytes(text)
    for begin in range(0, len(everything) - length + 1, CHUNK):
        data = everything[begin:begin + CHUNK + length - 1]
        pieces = Pieces(data)
        at = np.arange(len(data) - GRAM + 1)
        grams = pieces.hashes(at, at + GRAM)
        # The place in the low bits makes the first of equal grams the least.
        bits = np.uint64(int(len(data)).bit_length())
        least = _least((grams >> bits << bits) | at.astype(np.uint64), length - GRAM + 1)
        anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        after = np.append(first[1:], len(anchors))
        anchor = anchors[first]
        whole = mix(pieces.hashes(first, after - 1 + length) + (anchor - first).astype(np.uint64))
        for row in zip(grams[anchor].view(np.int64).tolist(), whole.view(np.int64).tolist(),
                       (first + begin).tolist(), (after - first).tolist(), (anchor - first).tolist()):
            yield dict(zip(("shared", "whole", "first", "n", "reach"), row))


def split_group(data: bytes, first: int, reach: int, size: int, length: int,
                ranges: list[dict] | None = None) -> list[dict]:
    """The windows of a group in smaller groups of ``size``, with hashes of the
    bytes they share and, independent of it, of those they cover.

    The groups are laid out from the anchor, and what they share is hashed as
    if they were full, so equal windows always fall in groups that share the
    same bytes. ``ranges`` limits the result to groups that start in them.
    """
    raw = np.frombuffer(data, np.uint8)
    cells = np.arange((reach - (len(raw) - length)) // size, reach // size + 1)
    nearest, furthest = cells * size, (cells + 1) * size - 1
    start = np.maximum(reach - furthest, 0)
    end = np.minimum(reach - nearest, len(raw) - length)
    if ranges is not None:
        wanted = np.zeros(len(raw), bool)
        for r in ranges:
            wanted[r["start"] - first:r["start"] - first + r["windows"]] = True
        cells, nearest, furthest, start, end = (x[wanted[start]] for x in (cells, nearest, furthest, start, end))
    shared = mix(Pieces(raw).hashes(reach - nearest, reach - furthest + length) + cells.astype(np.uint64))
    whole = mix(Pieces(raw, 1).hashes(start, end + length) + (reach - end).astype(np.uint64))
    return [dict(zip(("start", "windows", "shared", "whole"), row))
            for row in zip((start + first).tolist(), (end - start + 1).tolist(),
                           shared.view(np.int64).tolist(), whole.view(np.int64).tolist())]


def without(text: str | None, groups: list[dict] | None, length: int) -> tuple[bytes, int, int, int]:
    """The bytes outside all given windows; bytes before, bytes cut and cuts."""
    data = (text or "").encode()
    kept, at, cuts = [], 0, 0
    last = -1  # end of the latest cut
    for first, n in sorted((g["first"], g["n"]) for g in groups or []):
        if first > last:
            kept.append(data[at:first])
            cuts += 1
        at = last = max(last, first + n - 1 + length)
    kept = b"".join(kept) + data[at:]
    return kept, len(data), len(data) - len(kept), cuts


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """One row per document: its id, ``kept`` (the UTF-8 bytes outside every
    repeated string of ``length`` bytes), ``n_bytes`` before cutting,
    ``n_removed`` and ``n_spans``, the number of cuts.

    Strings are compared within documents and between them, on the texts as
    given, and never reach over the end of one. ``kept`` may begin or end in
    the middle of a character. A null text has no bytes. Rows without an id are
    compared with nothing and stay whole. Rows that repeat an id are compared
    like others, and what is cut from one is cut from all.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    anchored = texts.select("doc", F.inline(row_function(
        lambda t: list(anchored_groups(t, length)),
        "array<struct<shared: bigint, whole: bigint, first: int, n: int, reach: int>>")("text")))
    alike = (anchored.groupBy("shared")
             .agg(F.count(F.lit(1)).alias("found"), F.min("whole").alias("low"), F.max("whole").alias("high"))
             .where(F.col("found") > 1).select("shared", (F.col("low") == F.col("high")).alias("same")))
    groups = anchored.join(alike, "shared").checkpoint()
    equal = groups.where("same").select("doc", "first", "n")

    # Among groups that differ, those with an equal elsewhere are repeated. Of
    # each kind one is looked at closer, to match it with the lone ones.
    mixed = groups.where(~F.col("same"))
    kinds = (mixed.groupBy("shared", "whole")
             .agg(F.count(F.lit(1)).alias("found"), F.min(F.struct("doc", "first", "n", "reach")).alias("one")).checkpoint())
    copied = mixed.join(kinds.where(F.col("found") > 1), ["shared", "whole"]).select("doc", "first", "n")
    closer = kinds.select("one.*", (F.col("found") == 1).alias("lone"))

    def cut_out(text: str | None, found: list[dict]) -> list[dict]:
        data = (text or "").encode()
        return [{**g, "data": data[g["first"]:g["first"] + g["n"] - 1 + length]} for g in found]

    by_doc = closer.groupBy("doc").agg(F.collect_list(F.struct("first", "n", "reach", "lone")).alias("found"))
    pieces = (texts.join(by_doc, "doc").select("doc", F.inline(row_function(
        cut_out, "array<struct<first: int, n: int, reach: int, lone: boolean, data: binary>>")("text", "found")))
        .dropDuplicates(["doc", "first"]).checkpoint())

    parts = "array<struct<start: int, windows: int, shared: bigint, whole: bigint>>"
    cells = pieces.select("doc", "first", "lone", F.inline(row_function(
        lambda data, first, reach: split_group(data, first, reach, CELL, length), parts)("data", "first", "reach")))
    alike = (cells.groupBy("shared")
             .agg(F.count(F.lit(1)).alias("found"), F.min("whole").alias("low"), F.max("whole").alias("high"))
             .where(F.col("found") > 1).select("shared", (F.col("low") == F.col("high")).alias("same")))
    settled = cells.join(alike, "shared").select("doc", "first", "lone", "start", "windows", "same").checkpoint()
    open_cells = (settled.where(~F.col("same")).groupBy("doc", "first")
                  .agg(F.collect_list(F.struct("start", "windows")).alias("ranges")))
    windows = pieces.join(open_cells, ["doc", "first"]).select("doc", "first", "lone", F.inline(row_function(
        lambda data, first, reach, ranges: split_group(data, first, reach, 1, length, ranges), parts)(
            "data", "first", "reach", "ranges")))
    repeated = windows.groupBy("shared", "whole").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") > 1)
    # A group has fewer windows than a window has bytes, so the bytes between
    # its first and last repeated window are all covered.
    lone = (settled.where(F.col("same") & F.col("lone")).select("doc", "first", "start", (F.col("start") + F.col("windows") - 1).alias("end"))
            .union(windows.join(repeated, ["shared", "whole"]).where("lone").select("doc", "first", "start", F.col("start").alias("end")))
            .groupBy("doc", "first").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select("doc", F.col("start").alias("first"), (F.col("end") - F.col("start") + 1).alias("n")))

    cuts = (equal.union(copied).union(lone).groupBy("doc").agg(F.collect_list(F.struct("first", "n")).alias("cuts")))
    cut = row_function(lambda text, found: without(text, found, length),
                       "struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>")
    return (docs.select(id_col, text_col).join(cuts, docs[id_col] == cuts["doc"], "left")
            .select(id_col, cut(F.col(text_col), F.col("cuts")).alias("c")).select(id_col, "c.*"))
