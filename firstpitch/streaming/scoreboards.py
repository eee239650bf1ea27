"""Keep the table of announced games current as scoreboard fetches land.

The per-game summary (first seen, listings, latest listing) is Spark's own
streaming aggregation, so its state lives in the checkpoint and a restart
neither loses nor double-counts a fetch. Each micro-batch's updated games
replace their rows in a table partitioned by date: fetches are for days close to
their own, so a batch rewrites few partitions however many games there are. A game
listed for several dates has a row under each, which all name its latest date; so
rewriting its dates reaches every row it has, and no partition loses its last row. A
second query on the same landing folder quarantines bodies that are not valid JSON
or lack an events list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstpitch.sources.scoreboard import scoreboard_games, scoreboard_rejects
from firstpitch.sources.tables import SCOREBOARD_PAGES, on_dates_of
from firstpitch.streaming.sources import landed_stream, run_available
from firstpitch.streaming.tables import exists, overwrite_partitions, stage

COLUMNS = ["game_id", "league", "game_date", "first_seen_at", "last_state", "listings"]
STORED = "game_id long, league string, latest_date date, first_seen_at timestamp_ntz, last_state string, listings long, game_date date"


def announced_summary(listings: DataFrame) -> DataFrame:
    """One row per game; ``dates`` has every date it was listed for."""
    latest = F.max_by(F.struct("league", "game_date", "state"), F.struct("fetched_at", "page_id"))
    return listings.groupBy("game_id").agg(
        F.min("fetched_at").alias("first_seen_at"),
        latest.alias("last"),
        F.count(F.lit(1)).alias("listings"),
        F.collect_set("game_date").alias("dates"),
        F.bool_or(F.col("game_date").isNull()).alias("undated"),
    ).select(
        "game_id",
        "last.league",
        "last.game_date",
        "first_seen_at",
        F.col("last.state").alias("last_state"),
        "listings",
        F.when(F.col("undated"), F.concat("dates", F.array(F.lit(None).cast("date")))).otherwise(F.col("dates")).alias("dates"),
    )


class ScoreboardStream:
    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out
        self.table = f"{out}/announced_games"

    def apply_batch(self, updated: DataFrame, batch_id: int) -> None:
        # Only the last batch can be run again, so two staging folders take turns.
        work = f"{self.out}/staging/{batch_id % 2}"
        rows = updated.withColumnRenamed("game_date", "latest_date").withColumn("game_date", F.explode("dates")).drop("dates")
        new = stage(rows, f"{work}/updated")
        if new.isEmpty():
            return
        if exists(self.spark, self.table):
            old = on_dates_of(self._rows(), new)
            new = old.join(new.select("game_id"), "game_id", "left_anti").unionByName(new)
        overwrite_partitions(stage(new, f"{work}/merged", partition="game_date"), self.table, "game_date")

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(STORED).parquet(self.table)

    def run(self, location: str, checkpoint: str, max_files: int | None = None) -> None:
        pages = landed_stream(self.spark, location, SCOREBOARD_PAGES, max_files)
        summary = announced_summary(scoreboard_games(pages))
        run_available(summary.writeStream.outputMode("update").foreachBatch(self.apply_batch), f"{checkpoint}/games")
        rejects = scoreboard_rejects(landed_stream(self.spark, location, SCOREBOARD_PAGES, max_files))
        run_available(
            rejects.writeStream.format("parquet").option("path", f"{self.out}/quarantine/scoreboard_pages"),
            f"{checkpoint}/rejects",
        )

    def games(self) -> DataFrame:
        latest = self._rows().filter(F.col("game_date").eqNullSafe(F.col("latest_date"))).drop("game_date")
        return latest.withColumnRenamed("latest_date", "game_date").select(*COLUMNS)
