"""Batch jobs on a stream, with their per-key state carried between micro-batches.

Per-record results (changelogs, the latest-value join) need each key's rows in
arrival order. A stream runs them as block scans, one for each micro-batch: the
scan goes on from what the one before it left per key. So a micro-batch may be
large and a key hot, as a key's rows still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyline.operators.scan import Carry


class CarriedJob:
    """Runs a job of ``scans`` scans on every micro-batch, for ``foreachBatch``.

    ``job`` takes the rows and one :class:`Carry` per scan and returns its
    output. Output and state of a micro-batch go to folders named by its number.
    One that is repeated after a failure reads the same state and replaces its
    own folders, so each change is kept exactly once. Rows of a micro-batch must
    not come before those of an earlier one in the job's order.
    """

    def __init__(self, folder: str, job: Callable[..., DataFrame], scans: int = 1):
        self.folder, self.job, self.scans = folder, job, scans

    def _state(self, scan: int, batch_id: int) -> str:
        return f"{self.folder}/state/{scan}/{batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carries = [Carry(spark.read.parquet(self._state(i, batch_id - 1)) if batch_id else None) for i in range(self.scans)]
        changes = self.job(batch, *carries)
        changes.write.mode("overwrite").parquet(f"{self.folder}/output/batch={batch_id}")
        for i, carry in enumerate(carries):
            carry.after.write.mode("overwrite").parquet(self._state(i, batch_id))

    def start(self, rows: DataFrame) -> StreamingQuery:
        """Run on all that the stream has now, then stop; goes on from the last stop."""
        return (rows.writeStream.foreachBatch(self).option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(availableNow=True).start())

    def output(self, spark: SparkSession) -> DataFrame:
        """All changes so far."""
        return spark.read.parquet(f"{self.folder}/output").drop("batch")
