"""Global row positions and running totals without a single-partition window.

An unpartitioned ``Window.orderBy`` moves every row into one task. Instead:

1. range-partition the rows on the sort key (Spark samples the key to pick
   balanced, ordered ranges) and keep them in a checkpoint;
2. number rows and sum values within each range (a window per range);
3. total each range (one small row per range), take prefix sums over those
   totals and broadcast them back as offsets; the broadcast holds one row per
   partition, a bound set by configuration, not by the data.

Trailing means over the last k positions are taken per block of positions,
with the last k-1 rows of each block copied into the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstpitch.session import durable


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_positions(
    df: DataFrame,
    order: list[Column],
    position: str = "position",
    running: dict[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based global position by ``order`` (which must be a total
    order) and, for each {output: input} in ``running``, the running sum of
    the input column up to and including the row."""
    running = running or {}
    n = partitions or _partitions(df)
    # Ranges come from a sample; both uses below must see the same ones.
    ranged = durable(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    local = Window.partitionBy("_range").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranged.withColumn("_pos", F.row_number().over(local))
    for out, col in running.items():
        numbered = numbered.withColumn(f"_run_{out}", F.sum(F.col(col)).over(upto))

    totals = ranged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(c)).alias(f"_t_{o}") for o, c in running.items()]
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{o}").over(before), F.lit(0)).alias(f"_off_{o}") for o in running],
    )
    joined = numbered.join(F.broadcast(offsets), "_range")
    out = joined.withColumn(position, (F.col("_off_n") + F.col("_pos")).cast("long"))
    for o in running:
        out = out.withColumn(o, F.col(f"_off_{o}") + F.col(f"_run_{o}"))
    drop = ["_range", "_pos", "_off_n"] + [f"_run_{o}" for o in running] + [f"_off_{o}" for o in running]
    return out.drop(*drop)


def trailing_mean(
    df: DataFrame, position: str, value: str, out: str, rows: int, block: int = 1_000_000
) -> DataFrame:
    """Mean of ``value`` over the row and up to ``rows - 1`` rows before it,
    by a dense 1-based ``position``. Rows are grouped in blocks of ``block``
    positions; the last ``rows - 1`` rows of each block are also sent to the
    next block, so each block's window is complete and no task holds more than
    one block."""
    if rows < 1 or block < rows:
        raise ValueError("need 1 <= rows <= block")
    pos = F.col(position)
    blk = F.floor((pos - 1) / F.lit(block)).cast("long")
    tail = ((pos - 1) % F.lit(block)) >= F.lit(block - (rows - 1))
    copies = F.when(tail & F.lit(rows > 1), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = df.withColumn("_copy", F.explode(copies)).withColumn("_block", blk + F.col("_copy"))
    w = Window.partitionBy("_block").orderBy(position).rowsBetween(-(rows - 1), Window.currentRow)
    return (
        spread.withColumn(out, F.avg(F.col(value)).over(w))
        .filter(F.col("_copy") == 0)
        .drop("_copy", "_block")
    )
