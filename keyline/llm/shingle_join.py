"""Similarity join of documents on the Jaccard index of their word shingles.

Documents with equal shingle sets are one node. The shingles are dealt into so
many parts that two sets that are similar enough must agree in one part at
least; nodes that share a part are candidates. Small sketches rule out most of
those that only have a passage in common. The rest is searched through inverted
lists for the members that reach the required overlap with a query: short lists
are merged with a heap, long ones are only probed by bisection.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm import node_sets
from keyline.llm.components import connected_components
from keyline.llm.rolling import mix, sequence_hashes, word_hashes
from keyline.llm.rowwise import row_function
from keyline.session import checkpointed

SPARE = 5  # one part more for each five needed, so that as many common ones can be left out
GROUP = 500  # sets searched through at once
SKETCH_GROUP = 4000  # sketches compared at once
WIDEST_SKETCH = 1 << 16
_SIZES = [1]  # least set size of each size class; each is about 1.3 times the one before
while _SIZES[-1] < 1 << 40:
    _SIZES.append(max(_SIZES[-1] + 1, _SIZES[-1] * 13 // 10))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, without ASCII
    case. A shorter text that has words is one run."""
    found = word_hashes(np.frombuffer((text or "").encode().lower(), np.uint8))
    return np.unique(sequence_hashes(found, max(1, min(words, len(found)))))


def node_of(found: np.ndarray) -> int:
    return int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def part_hashes(found: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Hashes of the parts of a set, and how many even and odd ones it can spare.

    Two sets whose intersection is at least ``percent`` percent of their union
    have a hash in common, also if each set leaves out as many of its most
    common even and odd hashes as it can spare: they agree in one part more
    than that, and the rarest of these parts stays in both.

    Sets of such a pair lie in one size class or in neighbouring ones, so each
    set is dealt for its own class and, near the upper end, for the next. The
    largest sets of a class differ in at most ``2 * largest * (100 - percent)
    / (100 + percent)`` shingles, and each difference spoils one part only.
    Hashes are even or odd as their size class is. Empty parts count as the
    most common ones.
    """
    own = bisect_right(_SIZES, len(found)) - 1
    classes = [own, own + 1] if len(found) * 100 // percent >= _SIZES[own + 1] else [own]
    mixed = mix(found)
    hashes, spared = [], [0, 0]
    for c in classes:
        needed = 2 * (_SIZES[c + 1] - 1) * (100 - percent) // (100 + percent) + 1
        spare = 1 + needed // SPARE
        parts = needed + spare
        part = found % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        filled, starts = np.unique(part[order], return_index=True)
        salt = np.uint64(c << 48)
        of_class = [mix(np.add.reduceat(mixed[order], starts) + mix(filled + salt))]
        if parts - len(filled) > spare:
            of_class.append(mix(~(np.setdiff1d(np.arange(parts, dtype=np.uint64), filled) + salt)))
        else:
            spared[c % 2] = spare - (parts - len(filled))
        hashes += [h >> np.uint64(1) << np.uint64(1) | np.uint64(c % 2) for h in of_class]
    return np.concatenate(hashes), spared


def sketch(found: np.ndarray) -> bytes:
    """One bit for each of about as many cells as the set has shingles: whether
    a cell has an odd number of them. Where the bits of two sets differ, so do
    the sets, which bounds their difference from below."""
    width = min(WIDEST_SKETCH, max(64, 1 << len(found).bit_length()))
    cells = np.bincount((found % np.uint64(width)).astype(np.int64), minlength=width)
    return np.packbits((cells & 1).astype(np.uint8), bitorder="little").tobytes()


def _narrowed(sketches: np.ndarray, n_bytes: int) -> np.ndarray:
    """Rows of sketches with their cells joined to fewer ones."""
    parts = sketches.reshape(len(sketches), -1, n_bytes)
    return np.bitwise_xor.reduce(parts, axis=1)


class Sketches:
    """Sketches of many sets, to tell which may be similar enough to a query."""

    def __init__(self, sizes: list[int], sketches: list[bytes]):
        by_width = defaultdict(list)
        for position, bits in enumerate(sketches):
            by_width[len(bits)].append(position)
        self._groups = [(np.array(at), np.array([sizes[i] for i in at]),
                         np.frombuffer(b"".join(sketches[i] for i in at), np.uint8).reshape(len(at), -1))
                        for at in by_width.values()]

    def near(self, size: int, bits: bytes, percent: int) -> np.ndarray:
        """Positions of all sets that can be similar enough, and maybe others."""
        query, found = np.frombuffer(bits, np.uint8)[None, :], [np.zeros(0, np.int64)]
        for positions, sizes, rows in self._groups:
            fits = np.flatnonzero(100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size))
            if len(fits):
                width = min(rows.shape[1], query.shape[1])
                differ = _narrowed(rows[fits], width) ^ _narrowed(query, width)
                n_bits = np.bitwise_count(differ.view(np.uint64)).sum(axis=1, dtype=np.int64)
                close = n_bits * (100 + percent) <= (sizes[fits] + size) * (100 - percent)
                found.append(positions[fits[close]])
        return np.concatenate(found)


def _repeated_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct rows of a sorted partition whose part another row may have too.

    The first and last row always stay, as their parts can go on in the
    neighbouring partitions.
    """
    held, stays = None, True
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not len(rows):
            continue
        part, node = rows["part"].to_numpy(), rows["node"].to_numpy()
        new = np.append(True, (part[1:] != part[:-1]) | (node[1:] != node[:-1]))
        rows, part = rows.filter(pa.array(new)), part[new]
        keep = np.zeros(len(part), bool)
        keep[0] = stays
        keep[1:] |= part[1:] == part[:-1]
        keep[:-1] |= part[1:] == part[:-1]
        yield from rows.slice(0, len(rows) - 1).filter(pa.array(keep[:-1])).to_batches()
        held, stays = rows.slice(len(rows) - 1).combine_chunks().to_batches()[0], bool(keep[-1])
    if held is not None:
        yield held


def required_overlap(a: int, b: int, percent: int) -> int:
    """Least intersection of sets of these sizes that are similar enough."""
    return -(-percent * (a + b) // (100 + percent))


class InvertedLists:
    """For each shingle, the positions of the sets that hold it, in order."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = [len(s) for s in sets]
        self.lists: dict[int, list[int]] = defaultdict(list)
        for position, found in enumerate(sets):
            for shingle in found.tolist():
                self.lists[shingle].append(position)

    def search(self, query: np.ndarray, percent: int) -> Iterator[int]:
        """Positions of the sets that reach the required overlap with the query."""
        lists = sorted((self.lists[s] for s in query.tolist() if s in self.lists), key=len)
        if not lists:
            return
        least = required_overlap(len(query), min(self.sizes), percent)
        # The long lists can add one each to a count, so a set must have the
        # rest of the overlap from the short lists.
        n_long = min(len(lists), max(0, least - 1), int(0.9 * least))
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        merged = heapq.merge(*short)
        position, count = next(merged, None), 1
        while position is not None:
            following = next(merged, None)
            if following == position:
                count += 1
                continue
            required = required_overlap(len(query), self.sizes[position], percent)
            if count + n_long >= required:
                for k, members in enumerate(long):
                    if count >= required or count + n_long - k < required:
                        break
                    at = bisect_left(members, position)
                    count += at < len(members) and members[at] == position
                if count >= required:
                    yield position
            position, count = following, 1


def _search_group(group: pa.Table, percent: int) -> pa.Table:
    """The members of one group that are similar enough to its query."""
    sets = [np.frombuffer(b, np.uint64) for b in group["shingles"].to_pylist()]
    members, query = group["member"].to_pylist(), group["query"][0].as_py()
    found = list(InvertedLists(sets).search(sets[members.index(query)], percent))
    return pa.table({"a": pa.array([query] * len(found), pa.int64()),
                     "b": pa.array([members[i] for i in found], pa.int64())})


def search(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` among distinct candidate pairs ``query``, ``member``.

    The members of a query are searched through in groups of about ``GROUP``,
    each with its own copy of the query's set.
    """
    groups = pairs.groupBy("query").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias("groups"))
    rows = (pairs.join(groups, "query")
            .select("query", "member", F.pmod(F.xxhash64("member"), F.col("groups")).cast("int").alias("group"))
            .union(groups.select("query", F.col("query").alias("member"),
                                 F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))))
    return (rows.join(sets, rows["member"] == sets["node"]).select("query", "group", "member", "shingles")
            .groupBy("query", "group").applyInArrow(lambda g: _search_group(g, percent), "a bigint, b bigint"))


def _join_components(block: pa.Table, percent: int) -> pa.Table:
    """Links that join components of a block's queries with those of its members."""
    sets = [np.frombuffer(b, np.uint64) for b in block["shingles"].to_pylist()]
    nodes, own, asks = (block[c].to_pylist() for c in ("member", "own", "asks"))
    members = [i for i, a in enumerate(asks) if not a]
    lists = InvertedLists([sets[i] for i in members])
    joined: dict[int, int] = {}

    def root(component: int) -> int:
        while component in joined:
            component = joined[component]
        return component

    links = []
    for i in (i for i, a in enumerate(asks) if a):
        for found in lists.search(sets[i], percent) if members else ():
            a, b = root(own[i]), root(own[members[found]])
            if a != b:
                joined[max(a, b)] = min(a, b)
                links.append((nodes[i], nodes[members[found]]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _near_others(block: pa.Table, percent: int) -> pa.Table:
    """Nodes of a block that may be similar enough to one of another component."""
    nodes, own, asks, sizes, bits = (block[c].to_pylist() for c in ("member", "own", "asks", "n", "sketch"))
    members = [i for i, a in enumerate(asks) if not a]
    sketches = Sketches([sizes[i] for i in members], [bits[i] for i in members])
    components = np.array([own[i] for i in members], np.int64)
    places, near = np.array(members, np.int64), np.zeros(len(nodes), bool)
    for i in (i for i, a in enumerate(asks) if a):
        found = sketches.near(sizes[i], bits[i], percent)
        found = found[components[found] != own[i]]
        near[places[found]] = True
        near[i] |= len(found) > 0
    return pa.table({"node": pa.array([nodes[i] for i in np.flatnonzero(near)], pa.int64())})


def compare_in_blocks(clusters: DataFrame, traits: DataFrame, size: int, compare: Callable, returns: str) -> DataFrame:
    """Compare the components (``own``) of each cluster by the nodes' ``traits``.

    All nodes outside a cluster's largest component are queries against all
    its nodes. Both are cut into blocks of about ``size``, and each block of
    queries meets each block of nodes in a group of its own. A node counts one,
    or its ``weight`` if the clusters have that column.
    """
    weight = F.col("weight") if "weight" in clusters.columns else F.lit(1)
    counts = (clusters.groupBy("cluster", "own").agg(F.sum(weight).alias("n"))
              .groupBy("cluster").agg(F.sum("n").alias("n"), F.max(F.struct("n", "own")).alias("largest"))
              .select("cluster", F.col("largest.own").alias("largest"), F.ceil(F.col("n") / size).alias("blocks"),
                      F.ceil((F.col("n") - F.col("largest.n")) / size).alias("query_blocks"))
              .where("query_blocks > 0"))
    nodes = clusters.join(counts, "cluster")
    values = [c for c in traits.columns if c != "node"]
    kept = ["cluster", "member", "own"]

    def blocks(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("member"), F.col(count))

    rows = (nodes.select(*kept, F.lit(False).alias("asks"), block("blocks").alias("block"), blocks("query_blocks").alias("query_block"))
            .union(nodes.where("own != largest")
                   .select(*kept, F.lit(True), blocks("blocks"), block("query_blocks"))))
    return (rows.join(traits, rows["member"] == traits["node"]).select(*kept, "asks", "block", "query_block", *values)
            .groupBy("cluster", "block", "query_block").applyInArrow(compare, returns))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked if the intersection of their sets of ``words``
    word shingles is at least ``percent`` percent of the union.
    ``component_id`` is the least id that a document reaches over links,
    itself included. Documents without words are linked with nothing, and so
    are rows without an id. Rows that repeat an id each give a row.
    """
    def scan(text: str | None) -> tuple[int, int | None, bytes | None, list[int]]:
        found = shingles(text, words)
        if not len(found):
            return 0, None, None, []
        return len(found), node_of(found), sketch(found), part_hashes(found, percent)[1]

    def parts_of(text: str | None) -> tuple[int | None, list[int]]:
        found = shingles(text, words)
        return (node_of(found), part_hashes(found, percent)[0].view(np.int64).tolist()) if len(found) else (None, [])

    rows = (docs.select(F.col(id_col).alias("id"), row_function(
        scan, "struct<n: bigint, node: bigint, sketch: binary, spared: array<int>>")(F.col(text_col)).alias("s"))
        .select("id", "s.*").transform(checkpointed))
    nodes = rows.where(F.col("node").isNotNull() & F.col("id").isNotNull())
    first = nodes.groupBy("node").agg(F.min("id").alias("first"))

    # Parts that more than one node has, with these nodes. Most parts occur
    # once; one sort brings equal parts together and drops these, so they are
    # hashed anew here rather than stored. The sort splits the rows of common
    # parts, and with the salt those of common texts.
    hashed = row_function(parts_of, "struct<node: bigint, parts: array<bigint>>")
    parts = (docs.where(F.col(id_col).isNotNull())
             .select(F.pmod(F.xxhash64(id_col), F.lit(256)).alias("salt"), hashed(F.col(text_col)).alias("s"))
             .select(F.explode("s.parts").alias("part"), "s.node", "salt")
             .sort("part", "node", "salt").select("part", "node")
             .mapInArrow(_repeated_parts, "part bigint, node bigint").transform(checkpointed))
    sketches = nodes.select("node", "n", "sketch", "spared").dropDuplicates(["node"]).transform(checkpointed)

    # Each node leaves out the most common parts that it can spare. These are
    # mostly from passages that many documents share.
    odd = F.pmod("part", F.lit(2))
    by_use = Window.partitionBy("node", odd).orderBy(F.desc("n"), "part")
    use = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = (parts.distinct().join(use, "part").withColumn("rank", F.row_number().over(by_use))
             .join(sketches.select("node", "spared"), "node").where(F.col("rank") > F.get("spared", odd.cast("int")))
             .select("part", "node").transform(checkpointed))
    sketches = sketches.drop("spared")

    # All members of a part are first compared with one of them: the one whose
    # parts are the most common, as most copies are close to it.
    common = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    weights = parts.join(common, "part").groupBy("node").agg(F.sum("n").alias("weight"))
    weighted = parts.join(weights, "node").transform(checkpointed)
    shared = (weighted.groupBy("part").agg(F.max(F.struct("weight", "node"))["node"].alias("query"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("part", "query"))
    met = weighted.join(shared, "part").select("part", "query", F.col("node").alias("member")).distinct().transform(checkpointed)

    def sets_of(wanted: DataFrame) -> DataFrame:
        wanted = wanted.join(first, "node").transform(checkpointed)
        return node_sets.sets_of(docs, id_col, text_col, wanted, lambda t: shingles(t, words), node_of).transform(checkpointed)

    def may_match(n: int, bits: bytes, other_n: int, other_bits: bytes) -> bool:
        return len(Sketches([n], [bits]).near(other_n, other_bits, percent)) > 0

    of_query = sketches.select(F.col("node").alias("query"), F.col("n").alias("query_n"), F.col("sketch").alias("query_sketch"))
    pairs = (met.where(F.col("member") != F.col("query")).select("query", "member").distinct()
             .join(sketches.withColumnRenamed("node", "member"), "member").join(of_query, "query")
             .where(100 * F.least("n", "query_n") >= percent * F.greatest("n", "query_n"))
             .where(row_function(may_match, "boolean")("n", "sketch", "query_n", "query_sketch"))
             .select("query", "member").transform(checkpointed))
    paired = pairs.select(F.explode(F.array("query", "member")).alias("node")).distinct()
    links = search(pairs, sets_of(paired), percent).transform(checkpointed)
    reached = connected_components(links)

    # Parts whose members are still apart tie them into clusters, in which
    # each component is then compared with the others.
    placed = (met.join(reached, met["member"] == reached["node"], "left")
              .select("part", "query", "member", F.coalesce("component", "member").alias("component")))
    apart = (placed.groupBy("part").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where(F.col("low") != F.col("high")).select("part"))
    rest = placed.join(apart, "part").select("query", "member", "component").distinct().transform(checkpointed)
    tied = connected_components(rest.select(F.col("query").alias("a"), F.col("member").alias("b")))
    clusters = (rest.select("member", F.col("component").alias("own")).distinct()
                .join(tied, F.col("member") == tied["node"], "left")
                .select("member", "own", F.coalesce("component", "member").alias("cluster")).transform(checkpointed))
    near = compare_in_blocks(clusters, sketches, SKETCH_GROUP, lambda b: _near_others(b, percent), "node bigint").distinct().transform(checkpointed)
    late = compare_in_blocks(clusters.join(near, clusters["member"] == near["node"], "left_semi"), sets_of(near), GROUP,
                             lambda b: _join_components(b, percent), "a bigint, b bigint")
    components = connected_components(links.union(late))

    whole = first.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = whole.groupBy("component").agg(F.min("first").alias("component_id"))
    named = whole.join(least, "component").select("node", "component_id")
    return (rows.join(named, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))
