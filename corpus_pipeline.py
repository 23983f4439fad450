"""From raw documents to tokens: the stages of the corpus pipeline.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with their columns; the last one adds the tokens. ``run`` writes each stage's
result as Parquet below the cluster's shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import bpe, decontaminate, jobs, line_dedup, quality_rules, shingle_join
from keyline.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge_documents(docs).where("kept").select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    return (line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))
            .select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies, and all without an id,
    which belong to no group. Rows that repeat both id and text become one."""
    first = (shingle_join.similar_documents(docs).where(F.col("component_id") == F.col("doc_id"))
             .select("doc_id").distinct())
    return (docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .unionByName(docs.where(F.col("doc_id").isNull())))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark text."""
    found = decontaminate.find_benchmark_text(docs, jobs.read(spark, data_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids, packed as unsigned 32-bit integers, and
    the text that the ids decode to."""
    codec = bpe.Codec(spark, jobs.default_tokenizer())
    coded = docs.withColumn("__coded", codec.round_trip(F.col("text")))
    return coded.select(*docs.columns, F.col("__coded.ids").alias("token_ids"),
                        (F.octet_length("__coded.ids") / 4).cast("bigint").alias("n_tokens"), F.col("__coded.decoded").alias("decoded"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = jobs.read(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if k < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{k}")
            docs = spark.read.parquet(f"{folder}/{k}")
    return docs
