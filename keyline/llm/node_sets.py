"""The full shingle sets of some documents, fetched without shuffling the others."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.rowwise import row_function
from keyline.session import for_one_action

FILTER_BITS = 1 << 25
ROW_BITS = 1 << 15  # of a bitmap that Spark aggregates


def _cell(column: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def id_filter(ids: DataFrame, column: str) -> np.ndarray:
    """Bits for the hashed cells of all ids. Its size is fixed: it never misses
    an id, but the more there are, the more others it lets through."""
    cells = ids.select(_cell(F.col(column)).alias("cell"))
    rows = (cells.groupBy(F.expr(f"cell div {ROW_BITS}").alias("row"))
            .agg(F.bitmap_construct_agg(F.col("cell") % ROW_BITS).alias("bits")).transform(for_one_action).collect())
    bits = np.zeros((FILTER_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row, found in rows:
        bits[row] = np.frombuffer(found, np.uint8)
    return bits.reshape(-1)


def sets_of(docs: DataFrame, id_col: str, text_col: str, wanted: DataFrame,
            shingles: Callable[[str | None], np.ndarray], node_of: Callable[[np.ndarray], int]) -> DataFrame:
    """``node`` and ``shingles``, its packed set, for distinct ``wanted`` nodes
    with the id of a document (``first``) that has this set."""
    bits = docs.sparkSession.sparkContext.broadcast(id_filter(wanted, "first"))

    def full(text: str | None, cell: int | None) -> list[dict]:
        if cell is None or not bits.value[cell >> 3] >> (cell & 7) & 1:
            return []
        found = shingles(text)
        return [{"found": node_of(found), "shingles": found.tobytes()}]

    # A list of one or none, as a filter on the result would make Spark run the
    # function twice, each time in a Python worker of its own.
    found = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.inline(row_function(
                 full, "array<struct<found: bigint, shingles: binary>>")(F.col(text_col), _cell(F.col(id_col))))))
    # Rows that repeat an id may have other texts.
    return (found.join(wanted, (found["id"] == wanted["first"]) & (found["found"] == wanted["node"]))
            .select("node", "shingles").dropDuplicates(["node"]))
