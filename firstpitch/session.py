"""Where jobs keep the tables and models they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(so that written tables and checkpoints survive the loss of an executor). A local
session without such a folder gets a fresh temporary one; a cluster's executors
would each see a folder of their own there, so on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK: dict[str, str] = {}


def workspace(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up only when it is unset."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    key = spark.sparkContext.applicationId
    if key not in _FALLBACK:
        _FALLBACK[key] = tempfile.mkdtemp(prefix="firstpitch-")
        spark.sparkContext.setCheckpointDir(_FALLBACK[key])
    return _FALLBACK[key]


def durable(df: DataFrame) -> DataFrame:
    """Cut the lineage with a checkpoint in the cluster's shared folder, so a
    lost executor costs only the files' reread and every reader sees the same rows."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(workspace(df.sparkSession))
    return df.checkpoint()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job: <workspace>/firstpitch/<job>/<uuid>."""
    return f"{workspace(spark)}/firstpitch/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether there is a file or folder at ``path``; with ``folder``, a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(place) and (not folder or system.getFileStatus(place).isDirectory())


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end: Spark marks that with a file."""
    return path_exists(spark, f"{path}/_SUCCESS")


def written(df: DataFrame, job: str, table: str) -> DataFrame:
    """Write a job's table into a new run folder and read it back."""
    path = f"{run_folder(df.sparkSession, job)}/{table}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_counted(df: DataFrame, path: str) -> int:
    """Write a table over what was at ``path``; how many rows it has, by the counts in
    the files' footers. (An ``Observation`` would count while writing, but once a
    session has used one, its freshly fitted MLlib models can't be sent to tasks.)"""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()
