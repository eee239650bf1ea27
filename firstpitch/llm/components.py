"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstpitch.llm.frames import durable

LINKS_PER_TASK = 100_000


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component): for every linked id the smallest one it is connected to.

    In each round every id hands its larger neighbours, then its smaller ones,
    to the smallest it knows, so that components shrink to stars in a number of
    rounds that grows with the logarithm of their size. Each round moves each
    link once; nothing is collected. Tasks are as many as the links call for.
    """
    pairs = durable(links.select(F.greatest(a, b).alias("x"), F.least(a, b).alias("y")).filter("x != y").distinct())
    tasks = pairs.count() // LINKS_PER_TASK + 1
    pairs = pairs.coalesce(tasks)
    while not _are_stars(pairs):
        both = pairs.unionByName(pairs.select(F.col("y").alias("x"), F.col("x").alias("y"))).coalesce(tasks)
        lowest = both.groupBy("x").agg(F.min("y").alias("low")).select("x", F.least("x", "low").alias("low"))
        larger = both.filter("y > x").join(lowest, "x").select(F.col("y").alias("x"), F.col("low").alias("y")).coalesce(tasks)
        lowest = larger.groupBy("x").agg(F.min("y").alias("low"))
        smaller = larger.join(lowest, "x").coalesce(tasks)
        handed = smaller.filter("y != low").select(F.col("y").alias("x"), F.col("low").alias("y"))
        pairs = handed.unionByName(smaller.select("x", F.col("low").alias("y"))).coalesce(tasks)
        pairs = durable(pairs.distinct().coalesce(tasks))
    stars = pairs.select(F.col("x").alias("id"), F.col("y").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every id has one smaller neighbour or only larger ones."""
    ends = pairs.select(F.col("x").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        pairs.select(F.col("y").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").isEmpty()
