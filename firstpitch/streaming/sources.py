"""Landed tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firstpitch.session import path_exists


def landed_stream(spark: SparkSession, location: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landed table.

    ``location`` is a folder of files, or one file ending in ``.parquet``
    (then its folder is watched for that file name only). ``max_files`` caps
    the files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = location.rstrip("/")
    if path.endswith(".parquet") and not path_exists(spark, path, folder=True):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(writer, checkpoint: str):
    """Run a stream over everything landed so far, then stop; progress is kept
    in ``checkpoint`` so the next run continues where this one ended."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
