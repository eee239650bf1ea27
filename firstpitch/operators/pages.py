"""What landed boxscore pages say beyond the latest score: the history of every game's
row, and the pitchers' season records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstpitch.functions.columns import round2
from firstpitch.operators.games import latest_pages, page_game_rows, team_game_log
from firstpitch.sources.tables import GAME_COLUMNS

FACTS = [c for c in GAME_COLUMNS if c != "game_id"]


def _runs(rows: DataFrame, *within: str) -> DataFrame:
    """Joins neighbouring rows (by ``at``) with the same ``game`` facts into one, with
    the first one's ``at`` and the sum of their ``pages``."""
    order = Window.partitionBy(*within).orderBy("at")
    changed = F.row_number().over(order) == 1
    changed = changed | ~F.col("game").eqNullSafe(F.lag("game").over(order))
    numbered = rows.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(order))
    return numbered.groupBy(*within, "run").agg(F.min("at").alias("at"), F.sum("pages").alias("pages"), F.any_value("game").alias("game"))


def game_versions(accepted: DataFrame) -> DataFrame:
    """Every version of each game's row, with the time from which and up to which its
    page said so. ``accepted`` has one row per page.

    Equal neighbours are joined within each day first. A game that was fetched all
    season is thereby spread over its days, and what is left of them is small."""
    facts = F.struct(*FACTS).alias("game")
    rows = page_game_rows(accepted).select("game_id", F.to_date("fetched_at").alias("day"), F.struct("fetched_at", "page_id").alias("at"), F.lit(1).alias("pages"), facts)
    versions = _runs(_runs(rows, "game_id", "day").drop("run", "day"), "game_id")
    later = F.lead("at").over(Window.partitionBy("game_id").orderBy("at"))
    return versions.withColumn("later", later).select(
        "game_id", F.col("run").cast("int").alias("version"), F.col("at.fetched_at").alias("valid_from"), F.col("later.fetched_at").alias("valid_to"), "pages", "game.*"
    )


def games_as_of(versions: DataFrame, time: dt.datetime) -> DataFrame:
    """The game table as the pages fetched up to ``time`` showed it."""
    now = F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")
    return versions.filter((F.col("valid_from") <= now) & (F.col("valid_to").isNull() | (F.col("valid_to") > now))).select(*GAME_COLUMNS)


def pitcher_seasons(accepted: DataFrame, lines: DataFrame) -> DataFrame:
    """Each pitcher's record by season and team, from the latest page of final games."""
    games = page_game_rows(latest_pages(accepted)).filter("status = 'final'")
    sides = team_game_log(games).select("game_id", "side", "team", "allowed_1st").join(games.select("game_id", "page_id", "game_date"), "game_id")
    started: Column = F.col("line") == 0
    agg = sides.join(lines, ["page_id", "side"]).groupBy(F.year("game_date").alias("season"), "team", "pitcher_id").agg(
        F.max_by("pitcher_name", F.struct("game_date", "game_id")).alias("pitcher_name"),
        F.count_distinct("game_id").alias("games"),
        F.count_if(started).alias("starts"),
        F.count_if(started & (F.col("allowed_1st") == 0)).alias("scoreless_starts"),
        F.sum("outs").alias("outs"),
        F.sum("earned_runs").alias("earned_runs"),
    )
    return agg.withColumn("era", round2(F.try_divide(27.0 * F.col("earned_runs"), F.col("outs"))))
