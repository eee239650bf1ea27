"""Projected starters beside games: who pitches a matchup's first inning, and how
the first innings of each starter went.

Starter grids name teams by a code that is unique within a league only. A start gets
the full team name of its file's league and code; if several teams share them it
belongs to each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstpitch.functions.columns import pct, round2
from firstpitch.operators.games import team_game_log
from firstpitch.sources.starter_grid import normalize_starters


def named_starts(grids: DataFrame, codes: DataFrame) -> DataFrame:
    """Every projected start whose team is known, ``team`` being its full name."""
    starts = normalize_starters(grids, "league").withColumnRenamed("team", "team_code")
    return starts.join(codes.select("league", "team_code", "team"), ["league", "team_code"])


def starter_matchups(predictions: DataFrame, starts: DataFrame) -> DataFrame:
    """Each matchup's two sides with their projected starts; a side without any has
    one row without a pitcher, and on a doubleheader's date one side lists all."""
    side = lambda name: F.struct(F.lit(name).alias("side"), F.col(f"{name}_team").alias("team"))
    sides = predictions.select("game_date", "away_team", "home_team", "predicted_nrfi_probability", F.inline(F.array(side("away"), side("home"))))
    return sides.join(starts, ["team", "game_date"], "left").select(
        "game_date",
        "away_team",
        "home_team",
        "side",
        "file_id",
        "block_no",
        "pitcher_name",
        "throws",
        "record",
        "era",
        "predicted_nrfi_probability",
    )


def starter_first_innings(games: DataFrame, starts: DataFrame) -> DataFrame:
    """Per team and projected starter the first innings of dates that leave no doubt:
    the grids agree on one pitcher, and the team played one game, which is final."""
    agreed = (
        starts.groupBy("team", "game_date")
        .agg(F.min("pitcher_name").alias("pitcher_name"), F.max("pitcher_name").alias("other"))
        .filter("pitcher_name = other")
    )
    played = (
        team_game_log(games)
        .groupBy("team", "game_date")
        .agg(F.count(F.lit(1)).alias("games"), F.min("status").alias("status"), F.min("allowed").alias("allowed"), F.min("allowed_1st").alias("runs"))
        .filter("games = 1 and status = 'final'")
    )
    rated = agreed.join(played, ["team", "game_date"]).groupBy("team", "pitcher_name")
    return rated.agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(F.col("allowed") == 0).alias("scoreless_starts"), F.sum("runs").alias("runs_allowed")
    ).withColumn("scoreless_pct", round2(pct("scoreless_starts", "starts")))
