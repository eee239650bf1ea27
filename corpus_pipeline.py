"""Prepare a training corpus from the table ``documents``: drop low-quality text,
keep one of each group of near copies, drop benchmark text, mix the sources to
their target weights and deal the result into shards.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result as Parquet under the cluster's shared folder and reads it back,
so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstpitch.llm import decontamination, mixing, ngram_join, quality, sharding
from firstpitch.llm.frames import read_table
from firstpitch.session import run_folder


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return quality.clean(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80% or more."""
    return ngram_join.one_of_each(docs, size=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    return mixing.mix(docs)


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard and its slot there."""
    return sharding.shard_by_bytes(docs)


STAGES = [
    ("quality rules", good_text),
    ("near copies", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; returns the sharded corpus."""
    out = run_folder(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
