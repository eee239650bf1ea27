"""Helpers shared by the text-corpus operators: reading the tables they work
on, cutting lineage durably, joining by measured size, and word patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstpitch.session import workspace

#: ASCII white space: the characters that separate words.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Rows and bytes a table may have to be sent to every executor.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def durable(df: DataFrame) -> DataFrame:
    """Cut the lineage with a checkpoint in the cluster's shared folder, so a
    lost executor costs only the files' reread."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(workspace(df.sparkSession))
    return df.checkpoint()


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows and
    ``BROADCAST_BYTES`` bytes (of its values as JSON text); beyond that it is left
    to a shuffled join, whose hot keys adaptive execution splits. Pass a cheap
    frame, such as a durable one: it is measured."""
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(df.columns)])))
    found = df.limit(rows + 1).agg(F.count("*").alias("rows"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()
    return F.broadcast(df) if found.rows <= rows and found.bytes <= BROADCAST_BYTES else df


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def word_count(text: str) -> Column:
    """How many runs of non-space characters a text has (null: 0)."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def without(df: DataFrame, *names: str) -> list[Column]:
    """The columns of ``df`` except those called ``names`` in any case."""
    drop = {n.lower() for n in names}
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in drop]


def apart(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns ``needed`` of ``docs``, and every row whole in the column
    ``_given``, where no result can clash with it."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_given")
    return docs.select(whole, *[F.col(f"`{c}`") for c in dict.fromkeys(needed)])


def map_rows(df: DataFrame, each, schema: str) -> DataFrame:
    """Apply ``each(*values) -> tuple`` to every row in Arrow batches; for steps
    that columns can't express."""
    names = [f.name for f in _parse(schema)]

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            rows = [each(*values) for values in zip(*[c.to_pylist() for c in batch.columns], strict=True)]
            columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=names)

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in _parse(schema)]
    return df.mapInArrow(run, schema)


def _parse(schema: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(schema).fields
