"""Near duplicates by MinHash: signatures, bands and connected components.

A document's signature holds the least value of each of many universal hashes
over its word shingles. Two sets agree in a place of their signatures with the
probability of their Jaccard index. Places are taken together in bands, and sets
that agree in a whole band are candidates. Signatures rule out most of those that
are not similar enough, and the full sets confirm the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm import node_sets
from keyline.llm.components import connected_components
from keyline.llm.rolling import mix
from keyline.llm.rowwise import row_function
from keyline.llm.shingle_join import compare_in_blocks, node_of, shingles

# A pair of Jaccard index 0.8 agrees in no band once in four million times.
BANDS, PLACES = 50, 6
HASHES = BANDS * PLACES
SIGNATURE_GROUP = 4000  # signatures compared at once
SET_GROUP = 1 << 23  # shingles in the sets compared at once
CHUNK = 256
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, (HASHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _random.integers(0, 1 << 63, (HASHES, 1), np.uint64)
_BAND_FACTORS = _random.integers(0, 1 << 63, PLACES, np.uint64) * np.uint64(2) + np.uint64(1)


def minima(found: np.ndarray) -> np.ndarray:
    """The least value of ``(a x + b) >> 32`` over a set, for each pair a, b."""
    keys = found >> np.uint64(32)
    least = np.full(HASHES, ~np.uint64(0))
    for k in range(0, len(keys), CHUNK):
        np.minimum(least, (_FACTORS * keys[k:k + CHUNK] + _TERMS).min(axis=1), out=least)
    return least >> np.uint64(32)


def signature(least: np.ndarray) -> bytes:
    """One byte for each minimum."""
    return mix(least).astype(np.uint8).tobytes()


def band_hashes(least: np.ndarray) -> np.ndarray:
    bands = (mix(least).reshape(BANDS, PLACES) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return mix(bands + np.arange(BANDS, dtype=np.uint64))


def least_agreement(percent: int) -> int:
    """Places in which signatures agree at least if their sets are similar
    enough: seven standard deviations below what is expected."""
    share = percent / 100
    return int(HASHES * share - 7 * (HASHES * share * (1 - share)) ** 0.5)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _signatures(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def _confirm_leader(group: pa.Table, percent: int) -> pa.Table:
    """Links of one leader with the members of its group."""
    sets = [np.frombuffer(b, np.uint64) for b in group["shingles"].to_pylist()]
    members, leader = group["member"].to_pylist(), group["leader"][0].as_py()
    own = sets[members.index(leader)]
    found = [m for m, s in zip(members, sets) if m != leader and similar(own, s, percent)]
    return pa.table({"a": pa.array([leader] * len(found), pa.int64()), "b": pa.array(found, pa.int64())})


def _others(block: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows that ask, with the rows of other components that may be similar."""
    signs, own, asks = _signatures(block["signature"]), block["own"].to_numpy(), block["asks"].to_numpy()
    members = np.flatnonzero(~asks)
    for i in np.flatnonzero(asks).tolist():
        near = np.count_nonzero(signs[members] == signs[i], axis=1) >= least_agreement(percent)
        found = members[near & (own[members] != own[i])]
        if len(found):
            yield i, found


def _near_others(block: pa.Table, percent: int) -> pa.Table:
    near = {j for i, found in _others(block, percent) for j in (i, *found.tolist())}
    return pa.table({"node": block["member"].take(pa.array(sorted(near), pa.int64()))})


def _link_others(block: pa.Table, percent: int) -> pa.Table:
    """Links that join components of a block, one for each two joined."""
    sets = [np.frombuffer(b, np.uint64) for b in block["shingles"].to_pylist()]
    nodes, own = block["member"].to_pylist(), block["own"].to_pylist()
    joined: dict[int, int] = {}

    def root(component: int) -> int:
        while component in joined:
            component = joined[component]
        return component

    links = []
    for i, found in _others(block, percent):
        for j in found.tolist():
            a, b = root(own[i]), root(own[j])
            if a != b and similar(sets[i], sets[j], percent):
                joined[max(a, b)] = min(a, b)
                links.append((nodes[i], nodes[j]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the intersection of their sets of ``words`` word
    shingles is at least ``percent`` percent (80 or more) of the union; a
    shorter text is one shingle, and ASCII case is ignored. ``component_id`` is
    the least id that a document reaches over links, itself included, and
    ``kept`` marks the document with that id.

    Documents without words are linked with nothing and kept. Rows without an
    id are linked with nothing too; they have no component and are kept. Rows
    that repeat an id each give a row.
    """
    if percent < 80:
        raise ValueError("the bands miss pairs that are less than 80 percent similar")

    def sketch(text: str | None) -> tuple[int, int | None, bytes | None, list[int] | None]:
        found = shingles(text, words)
        if not len(found):
            return 0, None, None, None
        least = minima(found)
        return len(found), node_of(found), signature(least), band_hashes(least).view(np.int64).tolist()

    rows = (docs.select(F.col(id_col).alias("id"), row_function(
        sketch, "struct<n: bigint, node: bigint, signature: binary, bands: array<bigint>>")(F.col(text_col)).alias("s"))
        .select("id", "s.*").checkpoint())
    nodes = rows.where(F.col("node").isNotNull() & F.col("id").isNotNull())
    first = nodes.groupBy("node").agg(F.min("id").alias("first"))
    sketches = nodes.dropDuplicates(["node"]).select("node", "n", "signature", "bands").checkpoint()
    traits = sketches.select("node", "n", "signature")

    # The members of a band are first compared with one of them.
    members = sketches.select(F.explode("bands").alias("band"), F.col("node").alias("member"))
    leaders = (members.groupBy("band").agg(F.min("member").alias("leader"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").select("band", "leader"))
    met = members.join(leaders, "band").select("band", "leader", "member").checkpoint()

    def agree(a: bytes, b: bytes) -> bool:
        same = np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)
        return int(np.count_nonzero(same)) >= least_agreement(percent)

    def sets_of(wanted: DataFrame) -> DataFrame:
        wanted = wanted.select("node").distinct().join(first, "node").checkpoint()
        return node_sets.sets_of(docs, id_col, text_col, wanted, lambda t: shingles(t, words), node_of).checkpoint()

    of_leader = traits.select(F.col("node").alias("leader"), F.col("signature").alias("leader_signature"))
    pairs = (met.where("member != leader").select("leader", "member").distinct()
             .join(traits.withColumnRenamed("node", "member"), "member").join(of_leader, "leader")
             .where(row_function(agree, "boolean")("signature", "leader_signature")).select("leader", "member", "n").checkpoint())
    groups = pairs.groupBy("leader").agg(F.ceil(F.sum("n") / SET_GROUP).alias("groups"))
    dealt = (pairs.join(groups, "leader").select("leader", "member", F.pmod(F.xxhash64("member"), F.col("groups")).alias("group"))
             .union(groups.select("leader", "leader", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)))))
    sets = sets_of(pairs.select(F.explode(F.array("leader", "member")).alias("node")))
    links = (dealt.join(sets, dealt["member"] == sets["node"]).select("leader", "group", "member", "shingles")
             .groupBy("leader", "group").applyInArrow(lambda g: _confirm_leader(g, percent), "a bigint, b bigint").checkpoint())
    reached = connected_components(links)

    # Where members of a band are still apart, each component is compared with
    # the others among all that were compared with the same leader.
    placed = (met.join(reached, met["member"] == reached["node"], "left")
              .select("band", F.col("leader").alias("cluster"), "member", F.coalesce("component", "member").alias("own")))
    apart = placed.groupBy("band").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low != high").select("band")
    clusters = placed.join(apart, "band").select("cluster", "member", "own").distinct().checkpoint()
    near = compare_in_blocks(clusters, traits.drop("n"), SIGNATURE_GROUP, lambda b: _near_others(b, percent), "node bigint").distinct().checkpoint()
    sizes = near.join(traits, "node").select("node", F.col("n").alias("weight"), "signature")
    weighed = clusters.join(sizes, clusters["member"] == sizes["node"]).select("member", "own", "cluster", "weight")
    late = compare_in_blocks(weighed, sets_of(near).join(sizes.drop("weight"), "node"), SET_GROUP,
                             lambda b: _link_others(b, percent), "a bigint, b bigint")
    components = connected_components(reached.select(F.col("node").alias("a"), F.col("component").alias("b")).union(late))

    whole = first.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = whole.groupBy("component").agg(F.min("first").alias("component_id"))
    named = whole.join(least, "component").select("node", "component_id")
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (rows.join(named, "node", "left").select("id", "n", component_id.alias("component_id"))
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
