"""A sink that keeps the current row of each key of an update stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class LatestRows:
    """Takes only the rows that a micro-batch changed; they replace older ones.

    Each micro-batch writes a folder of its own, named by its number, so one
    that is repeated after a failure replaces what it wrote before. Readers see
    each key's row from the latest micro-batch that has one. Use an instance as
    the ``foreachBatch`` function of a query in update mode.
    """

    def __init__(self, folder: str, keys: list[str]):
        self.folder, self.keys = folder, keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(self.folder)
        values = [c for c in rows.columns if c not in (*self.keys, "batch")]
        latest = F.max_by(F.struct(*values), "batch").alias("__latest")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"__latest.{c}").alias(c) for c in values])
