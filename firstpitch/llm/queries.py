"""Corpus jobs: each takes a Spark session and the folder of Parquet tables, and
applies one operator to a whole table with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstpitch.llm import decontamination, html_text, line_dedup, mixing, ngram_join, personal_data, quality, secrets, sharding, simhash
from firstpitch.llm.frames import read_table, text_or_empty


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every document without passages that occurred before."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeats(docs).select("doc_id", "n_lines", "n_deleted", F.col("clean_text").alias("text"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is text of a benchmark item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.contamination(docs, read_table(spark, folder, "benchmark")).drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts of every document and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.judge(docs).select("doc_id", *quality.MEASURES, "base_failed", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.with_copies(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, in shards of near equal bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    light = docs.select("doc_id", "text", F.crc32(text_or_empty("text")).alias("text_crc32"))
    return sharding.shard_by_bytes(light).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return ngram_join.similar_groups(docs, size=3, percent=90).withColumnRenamed("doc", "doc_id")


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of nearly equal ones it is in."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return simhash.similar_groups(docs).withColumnRenamed("doc", "doc_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.scan(read_table(spark, folder, "documents").select("doc_id", "text"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets."""
    return secrets.scan(read_table(spark, folder, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return html_text.extract(pages, key="page").select("page.page_id", "page.url", "text", "n_chars")
