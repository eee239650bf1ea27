"""Deal a corpus into shards of nearly equal bytes by sampled splitters.

Documents are ordered by a hash of their text, so copies of a text lie side by
side. A sample of keys, drawn in proportion to size, gives quantile splitters;
the bytes of every range are then counted exactly, and ranges that turn out
overfull are divided at further sampled keys. Within a range, running sums give each
document its exact place in the whole order, and its shard follows from that
place. No task holds more than one range, and the number of ranges grows with the
corpus, so a range stays near ``range_bytes`` at any size. A text whose copies fill
many ranges is divided between its copies.

Defined cases: null text has no bytes (size 1); repeated rows are placed side by
side, each in a slot of its own; copies of a text share a shard unless they
weigh more than ``together`` of one; an empty table gives an empty result;
input columns named like a result column are replaced by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstpitch.llm.frames import durable, text_or_empty, without

RESULT = ("size", "shard", "slot")
LOWEST = -(2**63)
FEWEST_RANGES = 1024


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    body = text_or_empty(text)
    return docs.select(
        *without(docs, *RESULT),
        (F.octet_length(body).cast("long") + 1).alias("size"),
        F.xxhash64(body).alias("_text"),
        F.xxhash64(F.col(f"`{key}`")).alias("_own"),
    )


def _splitters(light: DataFrame, total: int, samples: int, step: int, overfull: float) -> DataFrame:
    """Splitters as (_text, _own, number), at most ``samples`` by expectation:
    every ``step``-th sampled key, and every sampled key where the exact count
    shows a range with over ``overfull`` times its due bytes."""
    chance = F.col("size") * F.lit(samples / max(total, 1))
    roll = F.shiftrightunsigned(F.xxhash64(F.lit(5), "_text", "_own"), 11) / F.lit(float(2**53))
    drawn = light.filter(roll < chance).select("_text", "_own").distinct()
    in_order = Window.orderBy("_text", "_own")
    # A splitter starts before all copies of its text, unless the one before it has the same text.
    ranked = durable(
        drawn.withColumn("rank", F.row_number().over(in_order))
        .withColumn("_own", F.when(F.lag("_text").over(in_order) == F.col("_text"), F.col("_own")).otherwise(F.lit(LOWEST)))
    )
    coarse = ranked.filter(F.col("rank") % step == 0).select("_text", "_own")
    due = total * step / max(samples, 1)
    crowded = (
        _in_ranges(light, _table(coarse)).groupBy("_range").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > overfull * due)
    )
    fine = _in_ranges(ranked.select("_text", "_own"), _table(coarse)).join(F.broadcast(crowded), "_range", "left_semi")
    return durable(coarse.unionByName(fine.select("_text", "_own")).distinct())


def _table(splitters: DataFrame) -> DataFrame:
    """Splitters by the first byte of the text's hash, to look a key up among few."""
    byte = splitters.groupBy(F.shiftright("_text", 56).alias("_byte")).agg(
        F.sort_array(F.collect_list(F.struct("_text", "_own"))).alias("_cuts")
    )
    every = splitters.sparkSession.range(-128, 128, numPartitions=1).select(F.col("id").alias("_byte"))
    before = Window.orderBy("_byte").rowsBetween(Window.unboundedPreceding, -1)
    cuts = F.coalesce(F.size("_cuts"), F.lit(0))
    return every.join(byte, "_byte", "left").select(
        "_byte",
        F.coalesce("_cuts", F.array().cast("array<struct<_text:bigint,_own:bigint>>")).alias("_cuts"),
        F.coalesce(F.sum(F.when(F.col("_cuts").isNull(), 0).otherwise(cuts)).over(before), F.lit(0)).alias("_base"),
    )


def _in_ranges(keyed: DataFrame, table: DataFrame) -> DataFrame:
    """Each row with the number of splitters at or below its key."""
    own = F.struct(F.col("_text"), F.col("_own"))
    below = F.size(F.filter("_cuts", lambda cut: cut <= own))
    placed = keyed.withColumn("_byte", F.shiftright("_text", 56)).join(F.broadcast(table), "_byte")
    return placed.withColumn("_range", F.col("_base") + below).drop("_byte", "_cuts", "_base")


def _positions(keyed: DataFrame, table: DataFrame, ranges: DataFrame, total: int, shards: int, together: float) -> DataFrame:
    """Each row's shard and its number in the order of all rows."""
    in_range = Window.partitionBy("_range").orderBy("_text", "_own")
    so_far = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copies = Window.partitionBy("_range", "_text")
    ranked = (
        _in_ranges(keyed, table)
        .join(F.broadcast(ranges), "_range")
        .withColumn("_end", F.col("_bytes_before") + F.sum("size").over(so_far))
        .withColumn("_row", F.col("_rows_before") + F.row_number().over(in_range) - 1)
        .withColumn("_group", F.sum("size").over(copies))
        .withColumn("_group_end", F.max("_end").over(copies))
    )
    middle: Column = F.when(
        F.col("_group") <= together * total / shards, F.col("_group_end") - F.col("_group") / 2
    ).otherwise(F.col("_end") - F.col("size") / 2)
    shard = F.least(F.floor(middle * F.lit(shards / max(total, 1))), F.lit(shards - 1)).cast("int")
    return ranked.withColumn("shard", shard)


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 16,
    key: str = "doc_id",
    text: str = "text",
    range_bytes: int = 128_000_000,
    step: int = 16,
    overfull: float = 2.0,
    together: float = 0.05,
) -> DataFrame:
    """``docs`` with ``size`` (bytes of the text plus 1), ``shard`` (0 to
    ``shards`` - 1) and ``slot`` (0, 1, ... within its shard)."""
    keyed = _keyed(docs, key, text)
    light = keyed.select("size", "_text", "_own")
    total = light.agg(F.sum("size")).first()[0] or 0
    samples = step * max(FEWEST_RANGES, total // range_bytes)
    table = durable(_table(_splitters(light, total, samples, step, overfull)))
    counts = _in_ranges(light, table).groupBy("_range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = durable(
        counts.select(
            "_range",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_before"),
        )
    )
    first = _positions(light, table, ranges, total, shards, together).groupBy("shard").agg(F.min("_row").alias("_first"))
    placed = _positions(keyed, table, ranges, total, shards, together).join(F.broadcast(first), "shard")
    return placed.select(*without(docs, *RESULT), "size", "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, its rows in slot order within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
