"""Quarantine tables: what the decoders reject, with its position and reason.

Each job writes its rejected rows to a table of its own below the cluster's
shared folder, so that they can be looked into and sent again, and returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyline.plans.behavior import behavior_quarantine
from keyline.plans.feeds import feed_quarantine
from keyline.plans.metrics import metric_quarantine
from keyline.plans.people import person_quarantine
from keyline.plans.scores import score_quarantine
from keyline.session import new_run_dir


def _written(rejected: DataFrame, name: str) -> DataFrame:
    spark = rejected.sparkSession
    path = new_run_dir(spark, name)
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def rejected_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(metric_quarantine(spark.read.parquet(f"{data_dir}/metric_messages.parquet")), "rejected-metrics")


def rejected_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(score_quarantine(spark.read.parquet(f"{data_dir}/score_messages.parquet")), "rejected-scores")


def rejected_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(behavior_quarantine(spark.read.parquet(f"{data_dir}/behavior_messages.parquet")), "rejected-behavior")


def rejected_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(person_quarantine(spark.read.parquet(f"{data_dir}/person_messages.parquet")), "rejected-people")


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(feed_quarantine(spark.read.parquet(f"{data_dir}/feed_lines.parquet")), "rejected-feed-lines")
