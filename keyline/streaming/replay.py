"""Replay a stored table as a stream, with stops and restarts in between.

The table is staged in arrival order in a shared input folder, a slice at a
time. After each slice a streaming query reads what is new and stops; the next
one starts from its checkpoint, which decides which files are new. This is how
the jobs prove that read positions and per-key state survive a stop. The number
of slices is fixed, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

STOPS = (0.5,)  # shares of the input after which a replay stops


def stage_part(df: DataFrame, folder: str) -> None:
    """Append one part of the input to the staged folder."""
    df.write.mode("append").parquet(folder)


def run_until_done(start: Callable[[], StreamingQuery]) -> None:
    """Start a query that reads all available input, and wait for it to end."""
    q = start()
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()


def stop_and_restart(sources: dict[str, DataFrame], order: Column, start: Callable[[], StreamingQuery],
                     stops: tuple[float, ...] = STOPS) -> None:
    """Run a query on each slice of its input, stopped and restarted in between.

    ``sources`` maps input folders to the tables that are staged there. All are
    cut at the same values of ``order``, a number that does not fall with
    arrival, which are the quantiles ``stops`` of the first table. Rows that
    arrived at the same time stay together.
    """
    at = order.cast("double")
    first = next(iter(sources.values()))
    cuts = [None, *first.select(at.alias("o")).approxQuantile("o", list(stops), 0.001), None]
    for low, high in zip(cuts, cuts[1:]):
        for folder, table in sources.items():
            part = table if low is None else table.where(at >= low)
            stage_part(part if high is None else part.where(at < high), folder)
        run_until_done(start)
