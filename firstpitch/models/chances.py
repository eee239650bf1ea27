"""Chances of scoreless first innings from both halves of the inning, and what
knowing the starting pitchers adds to them.

Both are logistic regressions with an L2 penalty, brought to their optimum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstpitch.models.training import fit, logistic
from firstpitch.operators.games import team_game_log
from firstpitch.operators.ordering import with_positions
from firstpitch.operators.results import FEATURES
from firstpitch.session import durable
from firstpitch.sources.tables import KEY

EXACT = 1e-13  # relative gain at which a fit counts as finished
ERAS = ["away_era", "home_era"]


def team_strengths(log: DataFrame) -> DataFrame:
    """Every team's ``attack`` and ``defence``: a team scores in its first inning with
    the log odds ``base`` + its attack + its opponent's defence.

    ``log`` is a team game log of final games with and without a run. Its rows are
    first counted by pair of teams, so the fit's passes do not grow with the number of
    games. The model holds two numbers per team on Spark's driver."""
    met = log.groupBy("team", "opponent").agg(F.count(F.lit(1)).alias("n"), F.sum("scored").alias("hits"))
    teams = durable(with_positions(log.select("team").distinct(), [F.col("team")], "number").select("team", (F.col("number") - 1).cast("double").alias("number")))
    numbered = met.join(teams.withColumnRenamed("number", "a"), "team").join(teams.toDF("opponent", "d"), "opponent")
    outcome = lambda label, weight: F.struct(F.lit(label).alias("label"), weight.cast("double").alias("weight"))
    rows = numbered.select("a", "d", F.inline(F.array(outcome(1.0, F.col("hits")), outcome(0.0, F.col("n") - F.col("hits"))))).filter("weight > 0")
    rows = durable(rows)
    encoded = OneHotEncoder(inputCols=["a", "d"], outputCols=["attacks", "defences"], dropLast=False).fit(rows).transform(rows)
    games = rows.agg(F.sum("weight")).first()[0]
    model = logistic(games, tol=EXACT).setWeightCol("weight").fit(VectorAssembler(inputCols=["attacks", "defences"], outputCol="features").transform(encoded))
    found = [float(c) for c in model.coefficients]
    half = len(found) // 2
    strengths = [(float(i), *pair) for i, pair in enumerate(zip(found[:half], found[half:], strict=True))]
    return teams.join(log.sparkSession.createDataFrame(strengths, "number double, attack double, defence double"), "number").select(
        "team", "attack", "defence", F.lit(float(model.intercept)).alias("base")
    )


def both_halves(games: DataFrame) -> DataFrame:
    """Each matchup's chance that neither team scores in the first inning, from the
    batting and pitching of both, adjusted for the opponents they met.

    Defined cases: a team without final games is an average one; if every team or none
    ever scored, so will all; without final games the chances are null."""
    matchups = games.select(*KEY).distinct()
    log = durable(team_game_log(games.filter("status = 'final'")).select("team", "opponent", "scored"))
    n, hits = log.agg(F.count(F.lit(1)), F.sum("scored")).first()
    if n and 0 < hits < n:
        strengths = durable(team_strengths(log))
        base = strengths.select("base").first()[0]
        for side in ("away", "home"):
            matchups = matchups.join(strengths.select(F.col("team").alias(f"{side}_team"), F.col("attack").alias(f"{side}_attack"), F.col("defence").alias(f"{side}_defence")), f"{side}_team", "left")
        scoreless = lambda side, other: 100 / (1 + F.exp(F.lit(base) + F.coalesce(f"{side}_attack", F.lit(0.0)) + F.coalesce(f"{other}_defence", F.lit(0.0))))
    else:
        scoreless = lambda side, other: F.lit(None if not n else 0.0 if hits else 100.0).cast("double")
    chances = matchups.select(*KEY, scoreless("away", "home").alias("away_scoreless_pct"), scoreless("home", "away").alias("home_scoreless_pct"))
    return chances.withColumn("predicted_nrfi_probability", F.col("away_scoreless_pct") * F.col("home_scoreless_pct") / 100)


def starter_value(labelled: DataFrame, starts: DataFrame, fitted_through: dt.date) -> DataFrame:
    """The chance of a scoreless first inning of every game after ``fitted_through``, by
    a model of the team rates and by one that also knows the starters' ERA; both are
    fitted on the games up to that day.

    ``labelled`` has games with their features and outcome, ``starts`` projected starts
    with full team names. A team's ERA of a day is the mean of its starts'; an unknown one
    counts as the mean of the fitted games. If these share one outcome it is predicted
    for all; without any the result is empty."""
    eras = starts.groupBy("team", "game_date").agg(F.avg("era").alias("era"))
    for side in ("away", "home"):
        labelled = labelled.join(eras.toDF(f"{side}_team", "game_date", f"{side}_era"), [f"{side}_team", "game_date"], "left")
    labelled = durable(labelled)
    early = F.col("game_date") <= F.lit(fitted_through)
    known = labelled.filter(early).agg(F.count(F.lit(1)).alias("n"), F.sum("nrfi_hit").alias("hits"), *[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in ERAS]).first()
    later = labelled.filter(~early if known.n else F.lit(False))
    result = ["game_id", "game_date", *ERAS, "nrfi_hit"]
    if not known.n or known.hits in (0, known.n):
        label = F.lit(float(bool(known.hits)))
        return later.select(*result, label.alias("team_chance"), label.alias("starter_chance"))
    filled = {c: F.coalesce(F.col(c), F.lit(known[c])) for c in ERAS}
    train = labelled.filter(early).withColumns(filled)
    scored = later.withColumn("given", F.struct(*ERAS)).withColumns(filled)
    for name, features in (("team_chance", FEATURES), ("starter_chance", [*FEATURES, *ERAS])):
        model = fit(train, logistic(known.n, tol=EXACT), features=features)
        scored = model.transform(scored).withColumn(name, _chance()).drop("features", "rawPrediction", "probability", "prediction")
    return scored.withColumns({c: F.col(f"given.{c}") for c in ERAS}).select(*result, "team_chance", "starter_chance")


def _chance() -> Column:
    return vector_to_array("probability")[1]
