"""Settling predictions against real first innings, and the scored table
behind every dashboard view."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstpitch.functions.columns import (
    HIT,
    MISS,
    PENDING,
    confidence_label,
    fireball_rating,
    fireball_tier,
    pick_result,
    round2,
)
from firstpitch.sources.tables import KEY

FEATURES = ["predicted_nrfi_probability", "away_nrfi_batting_rate", "home_nrfi_pitching_rate"]

RESULT_COLUMNS = [
    "game_id",
    "game_date",
    "away_team",
    "home_team",
    "away_nrfi_batting_rate",
    "home_nrfi_pitching_rate",
    "predicted_nrfi_probability",
    "away_1st",
    "home_1st",
    "actual_1st_inning_runs",
    "prediction_result",
]


def _played(games: DataFrame, strict: bool) -> DataFrame:
    keep = F.col("status") == F.lit("final") if strict else F.col("status") != F.lit("pending")
    a1, h1 = F.col("away_innings")[0], F.col("home_innings")[0]
    runs = F.coalesce(a1, F.lit(0)) + F.coalesce(h1, F.lit(0))
    return games.filter(keep).select(
        "game_id",
        *KEY,
        a1.alias("away_1st"),
        h1.alias("home_1st"),
        runs.alias("actual_1st_inning_runs"),
        F.when(runs == 0, F.lit(HIT)).otherwise(F.lit(MISS)).alias("prediction_result"),
    )


def settle(predictions: DataFrame, games: DataFrame, strict: bool = False) -> DataFrame:
    """One row per played game joined to its matchup prediction on the key.
    Pending games are dropped; games with an unknown first inning settle with
    0 runs (a HIT) unless ``strict`` keeps final games only."""
    return predictions.join(_played(games, strict), on=KEY, how="inner").select(*RESULT_COLUMNS)


def require_features(df: DataFrame) -> None:
    missing = [c for c in FEATURES if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")


def training_set(results: DataFrame) -> DataFrame:
    require_features(results)
    return results.select(
        "game_id",
        *KEY,
        *FEATURES,
        (F.col("actual_1st_inning_runs") == 0).cast("int").alias("nrfi_hit"),
    )


def rule_pick(df: DataFrame) -> Column:
    """The rule standing in for a model: probability >= 50 and away batting
    rate <= 78."""
    return (
        (F.col("predicted_nrfi_probability") >= 50) & (F.col("away_nrfi_batting_rate") <= 78)
    ).cast("int")


def scored_games(
    predictions: DataFrame,
    results: DataFrame,
    pick: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Every matchup with its tier, pick, confidence label and result: one
    row per matching result (two for a doubleheader), or one 'Pending' row.

    ``pick`` adds an integer ``model_prediction`` column (a fitted model's
    class); by default the rule pick is used."""
    res = results.select(*KEY, "game_id", "actual_1st_inning_runs", "prediction_result")
    joined = predictions.join(res, on=KEY, how="left").withColumn(
        "prediction_result", F.coalesce(F.col("prediction_result"), F.lit(PENDING))
    )
    if pick is None:
        picked = joined.withColumn("model_prediction", rule_pick(joined))
    else:
        picked = pick(joined)
    tier = fireball_tier(F.col("predicted_nrfi_probability"))
    out = picked.withColumn("tier", tier).withColumn("model_prediction_result", pick_result(F.col("model_prediction")))
    hit_pick = F.col("model_prediction_result") == F.lit(HIT)
    return out.select(
        *KEY,
        "game_id",
        "away_nrfi_batting_rate",
        "home_nrfi_pitching_rate",
        "predicted_nrfi_probability",
        "tier",
        fireball_rating(F.col("tier")).alias("fireball_rating"),
        "actual_1st_inning_runs",
        "prediction_result",
        F.col("model_prediction").cast("int").alias("model_prediction"),
        "model_prediction_result",
        confidence_label(F.col("tier"), hit_pick).alias("confidence_label"),
        (hit_pick & (F.col("prediction_result") == F.lit(HIT))).cast("int").alias("model_correct"),
    )


def tier_hit_rates(results: DataFrame) -> DataFrame:
    """How often each fireball tier had a scoreless first inning; all six tiers
    are listed (a fixed six-row dimension, broadcast)."""
    spark = results.sparkSession
    tiers = spark.range(0, 6).select(F.col("id").cast("int").alias("tier"))
    agg = (
        results.withColumn("tier", fireball_tier(F.col("predicted_nrfi_probability")))
        .groupBy("tier")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("prediction_result") == F.lit(HIT)).alias("hits"))
    )
    return (
        tiers.join(F.broadcast(agg), "tier", "left")
        .select(
            "tier",
            F.coalesce(F.col("games"), F.lit(0)).alias("games"),
            F.coalesce(F.col("hits"), F.lit(0)).alias("hits"),
        )
        .withColumn("hit_pct", round2(F.try_divide(F.col("hits").cast("double"), F.col("games")) * 100.0))
    )
