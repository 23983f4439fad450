"""The corpus jobs over the stored tables, ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import bpe, decontaminate, line_dedup, minhash, phrases, quality_rules, repeats, secret_scan, sharding, shingle_join, toxicity, whitening


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def default_tokenizer() -> str:
    """Definition of the tokenizer that TOKENIZER_DIR holds."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped as shared, and a digest of the rest."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts differ by one at most."""
    rows = read(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside benchmark passages and the items they are from."""
    found = decontaminate.find_benchmark_text(
        read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the decoded text."""
    codec = bpe.Codec(spark, default_tokenizer())
    coded = read(spark, data_dir, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: text statistics and whether it passes the quality rules."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return quality_rules.judge_documents(docs).select("doc_id", *quality_rules.ADDED)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets of known forms, their digest, and all spans found."""
    found = secret_scan.find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def written(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[count(kind) for kind, *_ in secret_scan.KINDS],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written("spans").alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: a toxicity score, learned from the labels of four folds in five."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = toxicity.labels_to_learn_from(read(spark, data_dir, "labels").where(~held_out))
    model = toxicity.learn(docs.join(F.broadcast(labels), "doc_id"))
    score = model.column(docs, F.col("text"))
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: shingles of three words, and the group of documents that
    share nine tenths of them."""
    return shingle_join.similar_documents(read(spark, data_dir, "documents"), words=3, percent=90)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes in strings of 200 bytes that occur elsewhere, and a
    digest of the bytes left without them."""
    return repeats.cut_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding: its places along the four main components."""
    found = whitening.whiten(read(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: the 2,000 phrases whose words attract each other the most."""
    return phrases.collocations(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: shingles of four words, and the group of documents that
    share four fifths of them."""
    return minhash.near_duplicates(read(spark, data_dir, "documents"), words=4)
