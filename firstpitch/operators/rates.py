"""Team first-inning rates and the matchup probabilities built from them.

A team's batting rate is the share of its games with no first-inning run
scored, its pitching rate the share with none allowed, both over home and
away games together. The probability of a scoreless first inning is the away
team's batting rate times the home team's pitching rate.

Team tables grow with the data (new leagues add teams), so they are joined
without broadcast hints; adaptive execution broadcasts them at run time only
when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstpitch.functions.columns import pct, round2
from firstpitch.operators.games import team_game_log
from firstpitch.operators.ordering import with_positions
from firstpitch.sources.tables import KEY

DEFAULT_RATE = 50.0


def team_stats(games: DataFrame, settled_only: bool = False) -> DataFrame:
    """Per team: games with no first-inning run scored (batting) and allowed
    (pitching). By default every status counts and unknown innings count as
    scoreless; ``settled_only`` keeps final games only."""
    log = team_game_log(games)
    if settled_only:
        log = log.filter(F.col("status") == F.lit("final"))
    agg = log.groupBy("team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("scored") == 0).alias("batting_nrfi_games"),
        F.count_if(F.col("allowed") == 0).alias("pitching_nrfi_games"),
    )
    return agg.select(
        "team",
        "batting_nrfi_games",
        F.col("games").alias("batting_total_games"),
        pct("batting_nrfi_games", "games").alias("batting_nrfi_pct"),
        "pitching_nrfi_games",
        F.col("games").alias("pitching_total_games"),
        pct("pitching_nrfi_games", "games").alias("pitching_nrfi_pct"),
    )


def rated_teams(stats: DataFrame) -> DataFrame:
    """Per team its rounded rates and their rounded product."""
    return stats.select(
        "team",
        round2("batting_nrfi_pct").alias("nrfi_batting_rate"),
        round2("pitching_nrfi_pct").alias("nrfi_pitching_rate"),
    ).withColumn(
        "nrfi_overall_probability", round2(F.col("nrfi_batting_rate") * F.col("nrfi_pitching_rate") / 100.0)
    )


def leaderboard(stats: DataFrame) -> DataFrame:
    """The rated teams with a rank (highest product first, then team name,
    binary order). Teams grow with the data, so the rank is a range-partitioned
    global position, not a single-task window."""
    rated = rated_teams(stats)
    order = [F.col("nrfi_overall_probability").desc_nulls_last(), F.col("team").asc()]
    ranked = with_positions(rated, order, position="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def probability(batting: Column, pitching: Column) -> Column:
    return round2(batting * pitching / F.lit(100.0))


def predict_games(games: DataFrame, board: DataFrame) -> DataFrame:
    """Every game with the away batting rate, home pitching rate and product."""
    bat = board.select(F.col("team").alias("away_team"), F.col("nrfi_batting_rate").alias("away_nrfi_batting_rate"))
    pit = board.select(F.col("team").alias("home_team"), F.col("nrfi_pitching_rate").alias("home_nrfi_pitching_rate"))
    a1, h1 = F.col("away_innings")[0], F.col("home_innings")[0]
    nrfi = F.coalesce(((F.col("status") == "final") & (a1 == 0) & (h1 == 0)).cast("int"), F.lit(0))
    return (
        games.select("game_id", "game_date", "away_team", "home_team", nrfi.alias("nrfi"))
        .join(bat, "away_team", "left")
        .join(pit, "home_team", "left")
        .select(
            "game_id",
            "game_date",
            "away_team",
            "home_team",
            "away_nrfi_batting_rate",
            "home_nrfi_pitching_rate",
            probability(F.col("away_nrfi_batting_rate"), F.col("home_nrfi_pitching_rate")).alias(
                "predicted_nrfi_probability"
            ),
            "nrfi",
        )
    )


def predict_games_as_of(games: DataFrame) -> DataFrame:
    """Point-in-time rates: for a game on date D only final games of earlier
    dates count, so a game never sees itself or its own day.

    Per (team, date) the day's final games are counted, running totals over
    the team's earlier dates are taken (one row per team and date, so a
    team's window is bounded by the season length), and each game is joined
    to its teams' rows for its own date."""
    log = team_game_log(games)
    final = (F.col("status") == F.lit("final")).cast("int")
    per_day = log.groupBy("team", "game_date").agg(
        F.sum(final).alias("n"),
        F.sum(final * (1 - F.col("scored"))).alias("bat0"),
        F.sum(final * (1 - F.col("allowed"))).alias("pit0"),
    )
    earlier = Window.partitionBy("team").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_day.select(
        "team",
        "game_date",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("prior_games"),
        F.coalesce(F.sum("bat0").over(earlier), F.lit(0)).alias("prior_bat0"),
        F.coalesce(F.sum("pit0").over(earlier), F.lit(0)).alias("prior_pit0"),
    )

    def rate(zero: str, n: str) -> Column:
        return F.when(F.col(n) > 0, round2(pct(zero, n))).otherwise(F.lit(DEFAULT_RATE))

    away = prior.select(
        F.col("team").alias("away_team"),
        "game_date",
        F.col("prior_games").alias("away_prior_games"),
        rate("prior_bat0", "prior_games").alias("away_nrfi_batting_rate"),
    )
    home = prior.select(
        F.col("team").alias("home_team"),
        "game_date",
        F.col("prior_games").alias("home_prior_games"),
        rate("prior_pit0", "prior_games").alias("home_nrfi_pitching_rate"),
    )
    return (
        games.select("game_id", "game_date", "away_team", "home_team")
        .join(away, ["away_team", "game_date"], "left")
        .join(home, ["home_team", "game_date"], "left")
        .select(
            "game_id",
            "game_date",
            "away_team",
            "home_team",
            F.col("away_prior_games").cast("long").alias("away_prior_games"),
            F.col("home_prior_games").cast("long").alias("home_prior_games"),
            "away_nrfi_batting_rate",
            "home_nrfi_pitching_rate",
            probability(F.col("away_nrfi_batting_rate"), F.col("home_nrfi_pitching_rate")).alias(
                "predicted_nrfi_probability"
            ),
        )
    )


def matchups(games: DataFrame) -> DataFrame:
    """Distinct game keys: a doubleheader is one matchup."""
    return games.select(*KEY).distinct()


def predict_matchups(games: DataFrame, snapshot: DataFrame, default: float = DEFAULT_RATE) -> DataFrame:
    """Each distinct matchup with the snapshot's away batting and home pitching
    rates (``default`` for an unknown team or a NULL rate) and their product."""
    bat = snapshot.select(F.col("team").alias("away_team"), F.col("nrfi_batting_rate").alias("_bat"))
    pit = snapshot.select(F.col("team").alias("home_team"), F.col("nrfi_pitching_rate").alias("_pit"))
    return (
        matchups(games)
        .join(bat, "away_team", "left")
        .join(pit, "home_team", "left")
        .select(
            *KEY,
            F.coalesce(F.col("_bat"), F.lit(default)).alias("away_nrfi_batting_rate"),
            F.coalesce(F.col("_pit"), F.lit(default)).alias("home_nrfi_pitching_rate"),
        )
        .withColumn(
            "predicted_nrfi_probability",
            probability(F.col("away_nrfi_batting_rate"), F.col("home_nrfi_pitching_rate")),
        )
    )


def snapshot_drift(snapshot: DataFrame, board: DataFrame) -> DataFrame:
    s = snapshot.select(
        "team",
        F.col("nrfi_batting_rate").alias("snapshot_batting"),
        F.col("nrfi_pitching_rate").alias("snapshot_pitching"),
        F.col("nrfi_overall_probability").alias("snapshot_overall"),
        F.lit(True).alias("_s"),
    )
    f = board.select(
        "team",
        F.col("nrfi_batting_rate").alias("fresh_batting"),
        F.col("nrfi_pitching_rate").alias("fresh_pitching"),
        F.col("nrfi_overall_probability").alias("fresh_overall"),
        F.lit(True).alias("_f"),
    )
    j = s.join(f, "team", "full_outer")
    return j.select(
        "team",
        "snapshot_batting",
        "snapshot_pitching",
        "snapshot_overall",
        "fresh_batting",
        "fresh_pitching",
        "fresh_overall",
        (F.col("fresh_batting") - F.col("snapshot_batting")).alias("delta_batting"),
        (F.col("fresh_pitching") - F.col("snapshot_pitching")).alias("delta_pitching"),
        (F.col("fresh_overall") - F.col("snapshot_overall")).alias("delta_overall"),
        F.coalesce(F.col("_s"), F.lit(False)).alias("in_snapshot"),
        F.coalesce(F.col("_f"), F.lit(False)).alias("in_games"),
    )
