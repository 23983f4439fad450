"""Session settings and shared working folders.

Jobs in this package never pick a machine-local folder on their own: anything
they must write (checkpoints, staged replays, sink folders) goes below the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time (message times are UTC
# instants), adaptive execution for skewed keys and small summaries, and
# Arrow batches for the few Python stateful operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "keyline",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(
            "spark.checkpoint.dir is not set; streaming jobs need a shared "
            "folder for checkpoints and staged input")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def for_one_action(df: DataFrame) -> DataFrame:
    """The same rows, for a single action.

    Spark removes the action's shuffle files when it ends. Otherwise they stay
    until the driver happens to collect its garbage, and many small steps fill
    the executors' disks. A second action would have to shuffle anew.
    """
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        return df.select("*")
    finally:
        conf.set(key, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """A checkpoint of the rows that leaves no shuffle files behind."""
    return for_one_action(df).checkpoint()


def set_checkpoint_dir_if_unset(spark: SparkSession, path: str) -> str:
    """Use ``path`` as the checkpoint folder only when the cluster named none."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path
