"""Streaming runs of the jobs: stop-and-restart replays, live expiry by the
wall clock, update mode, and the grouped-insert job.

Each job stages its stored input below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), runs the streaming query with a checkpoint there,
and returns the sink's content as a table.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.envelope import BLOCK_OFFSETS
from keyline.operators.joins import LEFT, RIGHT, connect_sides
from keyline.operators.retention import FIVE_MINUTES_MS
from keyline.operators.scan import granule
from keyline.plans import behavior, feeds, metrics, reports, scores, words
from keyline.session import new_run_dir
from keyline.sinks.latest import LatestRows
from keyline.sinks.writers import run_insert_script
from keyline.sources.lines import FEED_LINES_SCHEMA, TEXT_LINES_SCHEMA, read_lines_stream
from keyline.sources.topics import message_ms, read_topic_stream
from keyline.streaming.carried import CarriedJob
from keyline.streaming.replay import STOPS, stop_and_restart


def _dirs(spark: SparkSession, name: str) -> tuple[str, str, str]:
    run = new_run_dir(spark, name)
    return f"{run}/input", f"{run}/checkpoint", f"{run}/output"


def group_stats_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stats over metric messages read as a stream, stopped after part of
    the input and restarted from the checkpoint. The native aggregate keeps
    its state in the checkpoint; each micro-batch rewrites the complete table."""
    source = metrics.metric_messages(spark, data_dir)
    input_dir, checkpoint, output = _dirs(spark, "group_stats_restart")

    def overwrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    def start():
        stream = metrics.group_stats_of(metrics.decoded_metrics(read_topic_stream(spark, input_dir)))
        return (stream.writeStream.outputMode("complete").foreachBatch(overwrite)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    stop_and_restart({input_dir: source}, message_ms(), start)
    return spark.read.parquet(output).select(*metrics.STATS_COLUMNS)


def group_stats_update_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stats in update mode: each micro-batch emits the current row of
    every key1 it touched. The stored messages are replayed in two parts;
    returns every emitted row with its micro-batch id."""
    source = metrics.metric_messages(spark, data_dir)
    input_dir, checkpoint, output = _dirs(spark, "group_stats_update_mode")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(output)

    def start():
        stream = metrics.group_stats_of(metrics.decoded_metrics(read_topic_stream(spark, input_dir)))
        return (stream.writeStream.outputMode("update").foreachBatch(append)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    stop_and_restart({input_dir: source}, message_ms(), start)
    return spark.read.parquet(output).select("batch_id", *metrics.STATS_COLUMNS)


def behavior_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavior ingest into a folder of files, stopped and restarted; the file
    sink's log keeps each row exactly once across the restart."""
    source = behavior.behavior_messages(spark, data_dir)
    input_dir, checkpoint, output = _dirs(spark, "behavior_ingest_restart")

    def start():
        rows = behavior.behavior_rows_of(read_topic_stream(spark, input_dir)).select(*behavior.INGEST_COLUMNS)
        return (rows.writeStream.format("parquet").option("path", output)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    stop_and_restart({input_dir: source}, message_ms(), start)
    return spark.read.parquet(output).select(*behavior.INGEST_COLUMNS)


def word_count_stream(spark: SparkSession, data_dir: str, stops: tuple[float, ...] = STOPS) -> DataFrame:
    """Final count of each word of the live line feed. While the stream runs, only
    the counts that change go to the sink, where they replace the older ones."""
    input_dir, checkpoint, output = _dirs(spark, "word_count_stream")
    sink = LatestRows(output, ["word"])

    def start():
        counts = words.word_totals_of(read_lines_stream(spark, input_dir, TEXT_LINES_SCHEMA))
        return (counts.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    stop_and_restart({input_dir: words.text_lines(spark, data_dir)}, F.col("line_id"), start, stops)
    return sink.read(spark)


def hot_items_hourly(spark: SparkSession, data_dir: str, stops: tuple[float, ...] = STOPS) -> DataFrame:
    """The ten most viewed items of every hour, from the live behavior stream.
    Hours stay open, so late messages still count in the hour they belong to."""
    input_dir, checkpoint, output = _dirs(spark, "hot_items_hourly")
    sink = LatestRows(output, ["hour_start", "item_id"])

    def start():
        views = reports.hourly_views(behavior.behavior_rows_of(read_topic_stream(spark, input_dir)))
        return (views.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    stop_and_restart({input_dir: behavior.behavior_messages(spark, data_dir)}, message_ms(), start, stops)
    return reports.hottest(sink.read(spark))


def _score_changes(idle_ms: int, block: Column | None = None):
    return lambda rows, *carry: scores.changes_by_arrival(scores.decoded_scores(rows), idle_ms, carry, block)


def _metric_changes(idle_ms: int, block: Column | None = None):
    return lambda rows, carry: metrics.group_stats_changelog_of(metrics.decoded_metrics(rows), idle_ms, carry, block)


def latest_score_changelog_restart(spark: SparkSession, data_dir: str, stops: tuple[float, ...] = STOPS) -> DataFrame:
    """Latest-score changelog with five-minute retention, stopped and restarted;
    winners, last message times and change numbers carry over in the state."""
    run = new_run_dir(spark, "latest_score_changelog_restart")
    job = CarriedJob(run, _score_changes(FIVE_MINUTES_MS), scans=2)
    stop_and_restart({f"{run}/input": scores.score_messages(spark, data_dir)}, message_ms(),
                     lambda: job.start(read_topic_stream(spark, f"{run}/input")), stops)
    return job.output(spark)


def group_stats_changelog_restart(spark: SparkSession, data_dir: str, stops: tuple[float, ...] = STOPS) -> DataFrame:
    """Group-stats changelog with five-minute retention, stopped and restarted;
    aggregates, last message times and change numbers carry over in the state."""
    run = new_run_dir(spark, "group_stats_changelog_restart")
    job = CarriedJob(run, _metric_changes(FIVE_MINUTES_MS))
    stop_and_restart({f"{run}/input": metrics.metric_messages(spark, data_dir)}, message_ms(),
                     lambda: job.start(read_topic_stream(spark, f"{run}/input")), stops)
    return job.output(spark)


def _two_feeds(spark: SparkSession, run: str) -> DataFrame:
    """Both feeds as one stream of lines; each is a source with its own read position."""
    left, right = (read_lines_stream(spark, f"{run}/{side}", FEED_LINES_SCHEMA).drop("side") for side in (LEFT, RIGHT))
    return connect_sides(left, right)


def _feeds_by_side(spark: SparkSession, data_dir: str, run: str) -> dict[str, DataFrame]:
    lines = feeds.feed_lines(spark, data_dir)
    return {f"{run}/{side}": lines.where(F.col("side") == side) for side in (LEFT, RIGHT)}


def _join_lines(left_ttl_ms: int):
    return lambda lines, carry: feeds.join_feeds(feeds.decoded_feeds(lines), left_ttl_ms, carry=carry).select(*feeds.JOIN_COLUMNS)


def latest_value_join_restart(spark: SparkSession, data_dir: str, stops: tuple[float, ...] = STOPS) -> DataFrame:
    """Latest-value join of two live feeds (30 s left expiry), stopped and restarted;
    each key's latest values and their arrival times carry over in the state."""
    run = new_run_dir(spark, "latest_value_join_restart")
    job = CarriedJob(run, _join_lines(feeds.THIRTY_SECONDS_MS))
    stop_and_restart(_feeds_by_side(spark, data_dir, run), F.col("line_id"), lambda: job.start(_two_feeds(spark, run)), stops)
    return job.output(spark)


def live_join(spark: SparkSession, run: str, left_ttl_ms: int = feeds.THIRTY_SECONDS_MS) -> tuple[CarriedJob, DataFrame]:
    """The join as a live job runs it, and its input, the feeds below ``run``.

    A line arrives when the stream reads it. The left value's deadline is kept
    with it and lies ``left_ttl_ms`` after its own arrival, whatever comes in on
    the right; a line that arrives later finds no left value.
    """
    lines = _two_feeds(spark, run).withColumn("arrived_ms", F.unix_millis(F.current_timestamp()))
    return CarriedJob(run, _join_lines(left_ttl_ms)), lines


def live_join_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-value join whose left value expires 30 s after it arrived by the
    wall clock. The stored lines are fed in as fast as they can be read."""
    run = new_run_dir(spark, "live_join_processing_time")

    def start():
        job, lines = live_join(spark, run)
        return job.start(lines)

    stop_and_restart(_feeds_by_side(spark, data_dir, run), F.col("line_id"), start)
    return live_join(spark, run)[0].output(spark)


def live_changelog(spark: SparkSession, run: str, name: str, idle_ms: int = FIVE_MINUTES_MS) -> tuple[CarriedJob, DataFrame]:
    """A changelog (``group_stats`` or ``latest_score``) as a live job runs it, and
    its input, the topic below ``run``. A key is forgotten once no message of it
    has been read for ``idle_ms``; its next one starts over with ``+I`` while its
    change numbers go on."""
    messages = read_topic_stream(spark, f"{run}/{name}/input").withColumn("timestamp", F.current_timestamp())
    # All messages of a micro-batch arrive at once, so positions cut them into blocks.
    block = F.struct(message_ms(), "partition", granule(F.col("offset"), BLOCK_OFFSETS))
    if name == "group_stats":
        return CarriedJob(f"{run}/{name}", _metric_changes(idle_ms, block)), messages
    return CarriedJob(f"{run}/{name}", _score_changes(idle_ms, block), scans=2), messages


def wall_clock_idle_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-stats and latest-score changelogs whose keys are forgotten after five
    idle minutes by the wall clock, both as printed lines with the job's name, the
    key and the change number. The stored messages are fed in as fast as they can be read."""
    run = new_run_dir(spark, "wall_clock_idle_retention")
    sources = {"group_stats": metrics.metric_messages(spark, data_dir), "latest_score": scores.score_messages(spark, data_dir)}
    lines = {"group_stats": metrics.changelog_lines_of, "latest_score": scores.changelog_lines_of}
    out = []
    for name, source in sources.items():
        def start():
            job, messages = live_changelog(spark, run, name)
            return job.start(messages)

        stop_and_restart({f"{run}/{name}/input": source}, message_ms(), start)
        changes = live_changelog(spark, run, name)[0].output(spark)
        out.append(lines[name](changes).toDF("key", "change_no", "line").select(F.lit(name).alias("job"), "key", "change_no", "line"))
    return out[0].unionByName(out[1])


STATEMENT_SET_SINKS = {
    "behavior_rows": ["user_id", "item_id", "behavior", "ts"],
    "score_changes": ["user_name", "change_no", "op", "score", "ts"],
    "metric_changes": ["key1", "change_no", "op", "cnt", "val1_sum", "val2_max"],
}


def statement_set_job(spark: SparkSession, data_dir: str, script: str = "statement_set") -> DataFrame:
    """Run the inserts of a script as one job, each into its own sink; returns the
    rows per sink. ``script`` names one of the package's SQL files. It can select
    from the behavior ingest and the latest-score and group-stats changelogs."""
    text = resources.files("keyline.plans").joinpath(f"{script}.sql").read_text()
    behavior.behavior_rows(spark, data_dir).createOrReplaceTempView("behavior_ingest")
    scored = scores.decoded_scores(scores.score_messages(spark, data_dir))
    # The group-stats changelog reads its topic several times at once. Tasks that run at
    # the same time would each decode what is not stored yet, so it is stored first.
    measured = metrics.decoded_metrics(metrics.metric_messages(spark, data_dir)).persist()
    measured.count()
    scores.changes_by_arrival(scored, FIVE_MINUTES_MS).createOrReplaceTempView("latest_score_changes")
    metrics.group_stats_changelog_of(measured).createOrReplaceTempView("group_stats_changes")
    received = run_insert_script(spark, text, STATEMENT_SET_SINKS, new_run_dir(spark, script))
    measured.unpersist()
    return spark.createDataFrame(list(received.items()), "sink string, rows bigint")
