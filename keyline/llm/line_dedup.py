"""Removal of lines that many documents share.

Lines are normalised and hashed, distinct documents are counted per hash, and
lines above the limit are dropped from every document but one; what stays is
put together again in its old order.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.rowwise import row_function

SPACE = " \t\n\r\x0b\x0c"


def line_key(line: str, min_chars: int) -> bytes | None:
    """Hash of a line without outer white space and ASCII case; None if short."""
    line = line.strip(SPACE)
    return blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= min_chars else None


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Documents without the lines that ``min_docs`` documents or more hold.

    The document with the largest id that holds such a line keeps all its
    copies of it. Lines shorter than ``min_chars`` code points always stay.
    ``text_col`` is replaced; ``n_lines`` (before dropping) and ``n_dropped``
    are added, and replace columns of these names.

    A null text stays null and counts as one empty line. Rows that repeat an
    id count as one document and all lose the same lines. Rows without an id
    are not counted and keep all lines.
    """
    keys = row_function(
        lambda text: list({k for line in (text or "").split("\n") if (k := line_key(line, min_chars))}),
        "array<binary>")
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("doc"), F.explode(keys(F.col(text_col))).alias("line")))
    shared = (lines.groupBy("line")
              .agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("keeper"))
              .where(F.col("n") >= min_docs).select("line", "keeper"))
    dropped = (lines.join(shared, "line").where(F.col("doc") != F.col("keeper"))
               .groupBy("doc").agg(F.collect_set("line").alias("lines")))

    def rest(text: str | None, drop: list[bytes] | None) -> tuple[str | None, int, int]:
        all_lines = (text or "").split("\n")
        if not drop:
            return text, len(all_lines), 0
        drop = set(drop)
        kept = [line for line in all_lines if line_key(line, min_chars) not in drop]
        return "\n".join(kept), len(all_lines), len(all_lines) - len(kept)

    cut = row_function(rest, "struct<text: string, n_lines: bigint, n_dropped: bigint>")
    d = docs.drop("n_lines", "n_dropped")
    joined = d.join(dropped, d[id_col] == dropped["doc"], "left")
    result = joined.select(*[d[c] for c in d.columns], cut(d[text_col], dropped["lines"]).alias("__cut"))
    return result.select(*[F.col("__cut.text").alias(c) if c == text_col else F.col(c) for c in d.columns],
                         "__cut.n_lines", "__cut.n_dropped")
