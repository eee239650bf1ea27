"""Rewriting the partitions of a Parquet table that a micro-batch touched.

New partition content is first written to a staging folder of the batch,
then copied over the table with dynamic partition overwrite. Both steps are
idempotent for a given batch, so a micro-batch that Spark re-runs after a
failure leaves the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def stage(df: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    if partition == "game_date":
        from firstpitch.sources.tables import cluster_by_date

        df_out = cluster_by_date(df)
    else:
        df_out = df
    writer = df_out.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)  # a batch may be empty


def overwrite_partitions(staged: DataFrame, table: str, partition: str) -> None:
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(table)
    )
