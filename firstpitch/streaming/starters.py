"""Normalize starter grids as weekly files land. A file's rows depend on that
file only, so the stream is stateless: the file sink's commit log applies
each landed file exactly once across restarts, appending to the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstpitch.sources.starter_grid import normalize_starters
from firstpitch.sources.tables import STARTER_GRIDS
from firstpitch.streaming.sources import landed_stream, run_available


def run_starters_stream(spark: SparkSession, location: str, table: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    grids = landed_stream(spark, location, STARTER_GRIDS, max_files)
    writer = normalize_starters(grids).writeStream.format("parquet").option("path", table).outputMode("append")
    run_available(writer, checkpoint)
    return spark.read.parquet(table)
