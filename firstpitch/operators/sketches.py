"""Cheap approximate summaries for capacity planning and threshold checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_distinct_games_by_date(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct announced games per date (1% relative
    standard deviation; exact for small counts)."""
    return listings.groupBy("game_date").agg(F.approx_count_distinct("game_id", rsd).alias("approx_games"))


def approx_quantiles(df: DataFrame, column: str, probabilities=DECILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error at most 1/accuracy of the rows), one
    row per probability. A single mergeable sketch per partition is combined,
    so no value is sorted globally."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = df.filter(F.col(column).isNotNull()).agg(F.percentile_approx(column, probs, accuracy).alias("q"))
    return q.select(
        F.posexplode("q").alias("i", "value")
    ).select(F.get(probs, F.col("i")).alias("p"), F.col("value").cast("double").alias("value"))
