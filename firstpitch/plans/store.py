"""Writing intermediate tables once per session and reading them back.

A written table cuts the lineage of a long plan (so a lost executor only
recomputes from the table) and lets several reports share one computation.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from firstpitch.session import run_folder
from firstpitch.sources.tables import table_path

#: What games, predictions and results are computed from.
GAME_TABLES = ("boxscores", "team_snapshot")

_STORED: dict[tuple[str, str, str], str] = {}


def input_version(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> str:
    """A digest of the tables' files: their names, sizes and times."""
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha1()
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        system = path.getFileSystem(conf)
        files = system.listFiles(path, True) if system.exists(path) else None
        found = []
        while files is not None and files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        digest.update("\n".join([name, *sorted(found)]).encode())
    return digest.hexdigest()


def input_key(spark: SparkSession, folder: str, name: str, tables: tuple[str, ...] = GAME_TABLES) -> tuple[str, str, str]:
    """Changes as soon as a file of ``tables`` does, so that no old result is returned."""
    return (spark.sparkContext.applicationId, f"{folder} {input_version(spark, folder, tables)}", name)


def stored(spark: SparkSession, folder: str, name: str, build, tables: tuple[str, ...] = GAME_TABLES) -> DataFrame:
    """Write ``build()`` once per session and state of the ``tables`` it reads; read it back."""
    key = input_key(spark, folder, name, tables)
    path = _STORED.get(key)
    if path is None:
        digest = hashlib.sha1(key[1].encode()).hexdigest()[:12]
        path = f"{run_folder(spark, 'stored')}/{name}-{digest}"
        build().write.mode("errorifexists").parquet(path)
        _STORED[key] = path
    return spark.read.parquet(path)
