"""Model jobs: fit, compare, save, reload and score classifiers; score pick
rules against real outcomes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstpitch.models import chances as C
from firstpitch.models import training as M
from firstpitch.operators import rates as RT
from firstpitch.operators import reports as RP
from firstpitch.operators import results as RS
from firstpitch.plans import jobs
from firstpitch.plans.store import input_key, stored
from firstpitch.session import durable, run_folder, written
from firstpitch.sources.tables import KEY

_MODELS: dict[tuple[str, str, str], str] = {}


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The training set with its 80/20 split, written once per session."""
    return stored(spark, folder, "training_split", lambda: M.training_split(jobs.training_set(spark, folder)))


def training_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_rows(spark, folder).select("game_id", "split")


def _train_test(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    rows = split_rows(spark, folder)
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def _estimator(kind: str, n_train: int, train: DataFrame):
    if kind == "logistic":
        return M.logistic(n_train)
    if kind == "random_forest":
        return M.forest()
    if kind == "boosted":
        return M.boosted(depth=M.boosted_depth(train))
    raise ValueError(kind)


def fitted_model(spark: SparkSession, folder: str, kind: str):
    """Fit ``kind`` on the training rows once per session, save it under the
    workspace and return the model loaded back from storage."""
    key = input_key(spark, folder, kind)
    path = _MODELS.get(key)
    if path is None:
        train, _ = _train_test(spark, folder)
        n_train = train.count()
        if kind != "logistic":
            train = M.dealt(M.bounded(train, n_train), n_train)
        model = M.fit(train, _estimator(kind, n_train, train))
        path = M.save(model, f"{run_folder(spark, 'models')}/{kind}")
        _MODELS[key] = path
    return M.load(path)


def _held_out(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    _, test = _train_test(spark, folder)
    model = fitted_model(spark, folder, kind)
    return M.predict(model, test).select("game_id", "nrfi_hit", "prediction")


def _with_report(spark: SparkSession, predictions: DataFrame, job: str) -> DataFrame:
    """Write the held-out metrics and confusion matrix next to the model."""
    out = run_folder(spark, job)
    M.metrics(predictions).write.parquet(f"{out}/metrics")
    M.confusion_matrix(predictions).write.parquet(f"{out}/confusion_matrix")
    return predictions


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return _with_report(spark, _held_out(spark, folder, "logistic"), "train_logistic")


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _with_report(spark, _held_out(spark, folder, "random_forest"), "train_forest")


def train_boosted(spark: SparkSession, folder: str) -> DataFrame:
    return _with_report(spark, _held_out(spark, folder, "boosted"), "train_boosted")


def model_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return M.confusion_matrix(_held_out(spark, folder, "random_forest"))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """The three models on one shared split, metrics side by side."""
    rows = split_rows(spark, folder)
    sizes = rows.agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test")
    )
    parts = []
    for kind in ("logistic", "random_forest", "boosted"):
        m = M.metrics(_held_out(spark, folder, kind)).select(F.lit(kind).alias("model"), "accuracy", "precision", "recall")
        parts.append(m)
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    n = sizes.first()
    return out.select(
        "model",
        F.lit(int(n["n_train"])).cast("long").alias("n_train"),
        F.lit(int(n["n_test"])).cast("long").alias("n_test"),
        "accuracy",
        "precision",
        "recall",
    )


def score_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled game scored by the forest loaded back from storage."""
    model = fitted_model(spark, folder, "random_forest")
    return M.predict(model, jobs.training_set(spark, folder)).select("game_id", "nrfi_hit", "prediction")


def _model_pick(model):
    def pick(df: DataFrame) -> DataFrame:
        return M.predict(model, df).withColumnRenamed("prediction", "model_prediction")

    return pick


def scored_games_model(spark: SparkSession, folder: str) -> DataFrame:
    """The scored table with the saved forest's class as the pick."""

    def build() -> DataFrame:
        preds = jobs.matchup_predictions(spark, folder)
        results = RS.settle(preds, jobs.stored_games(spark, folder))
        model = fitted_model(spark, folder, "random_forest")
        return RS.scored_games(preds, results, pick=_model_pick(model)).select(
            *KEY,
            "game_id",
            "predicted_nrfi_probability",
            "tier",
            "fireball_rating",
            "prediction_result",
            "model_prediction",
            "model_prediction_result",
            "confidence_label",
            "model_correct",
        )

    return stored(spark, folder, "scored_games_model", build)


def model_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many settled games the saved forest calls scoreless on the report
    date and through it."""
    scored = scored_games_model(spark, folder)
    day = RP.report_date(jobs.settle_results(spark, folder))
    return RP.pick_rate_report(scored, day)


def pick_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.metrics(M.rule_prediction(jobs.training_set(spark, folder)))


def pick_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return M.confusion_matrix(M.rule_prediction(jobs.training_set(spark, folder)))


def train_pseudo_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression on pseudo-labels (probability >= 50) over every
    matchup prediction, split 80/20 on the game key with seed 42."""
    preds = jobs.matchup_predictions(spark, folder)
    RS.require_features(preds)
    labelled = preds.withColumn("pseudo_label", (F.col("predicted_nrfi_probability") >= 50).cast("int"))
    out = run_folder(spark, "train_pseudo_logistic")
    M.training_split(labelled, key=KEY).write.parquet(f"{out}/split")
    rows = spark.read.parquet(f"{out}/split")
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    model = M.fit(train, M.logistic(train.count(), max_iter=100), label="pseudo_label")
    scored = M.predict(M.load(M.save(model, f"{out}/model")), test).select(*KEY, "pseudo_label", "prediction")
    M.metrics(scored, label="pseudo_label").write.parquet(f"{out}/metrics")
    M.confusion_matrix(scored, label="pseudo_label").write.parquet(f"{out}/confusion_matrix")
    return scored


def labelled_as_of(games: DataFrame) -> DataFrame:
    """Final games with the features known before their date, and their outcome."""
    outcome = games.filter("status = 'final'").select("game_id", (F.col("yrfi") == 0).cast("int").alias("nrfi_hit"))
    return RT.predict_games_as_of(games).join(outcome, "game_id").select("game_id", *KEY, *RS.FEATURES, "nrfi_hit")


def backtest(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(predictions, models) of an honest backtest: each month's games are predicted by
    a logistic regression fitted on all earlier months, with rates from earlier dates.

    One model is fitted per month, so their number is bounded by the calendar; all
    months are then scored in one pass, as the models are a table of coefficients."""
    spark = games.sparkSession
    rows = durable(labelled_as_of(games).withColumn("month", F.trunc("game_date", "month")))
    months = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum("nrfi_hit").alias("hits")).orderBy("month").collect()
    models, n, hits = [], 0, 0
    for month in months:
        if 0 < hits < n:
            fitted = M.fit(rows.filter(F.col("month") < F.lit(month["month"])), M.logistic(n)).stages[-1]
            models.append((month["month"], n, float(fitted.intercept), [float(c) for c in fitted.coefficients]))
        elif n:  # one label so far: it is predicted
            models.append((month["month"], n, 1.0 if hits else -1.0, [0.0] * len(RS.FEATURES)))
        n, hits = n + month["n"], hits + month["hits"]
    models = spark.createDataFrame(models, "month date, train_games long, intercept double, coefficients array<double>")
    margin = F.col("intercept")
    for i, feature in enumerate(RS.FEATURES):
        margin = margin + F.col("coefficients")[i] * F.col(feature)
    scored = rows.join(F.broadcast(models), "month").withColumn("prediction", (margin > 0).cast("int"))
    return scored.select("month", "game_id", "game_date", "train_games", "nrfi_hit", "prediction"), models


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every game predicted from earlier months alone; also writes the months' models
    and their accuracy, precision and recall."""
    out = run_folder(spark, "monthly_backtest")
    predictions, models = backtest(jobs.stored_games(spark, folder))
    predictions.write.parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    models.write.parquet(f"{out}/models")
    M.metrics(predictions, by=("month",)).write.parquet(f"{out}/metrics")
    return predictions.drop("month")


def both_halves_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every matchup predicted from the batting and pitching of both teams; also writes
    the predictions table."""
    return written(C.both_halves(jobs.stored_games(spark, folder)), "both_halves_predictions", "predictions")


def starter_value(spark: SparkSession, folder: str, fitted_through: _dt.date = _dt.date(2025, 12, 31)) -> DataFrame:
    """Whether projected starters improve the picks: chances of all later games with and
    without them; also writes accuracy, precision and recall of both models."""
    out = run_folder(spark, "starter_value")
    labelled = labelled_as_of(jobs.stored_games(spark, folder))
    C.starter_value(labelled, jobs.named_starts(spark, folder), fitted_through).write.parquet(f"{out}/chances")
    chances = spark.read.parquet(f"{out}/chances")
    model = lambda name: F.struct(F.lit(name).alias("model"), (F.col(f"{name}_chance") > 0.5).cast("int").alias("prediction"))
    picks = chances.select("nrfi_hit", F.inline(F.array(model("team"), model("starter"))))
    M.metrics(picks, by=("model",)).write.parquet(f"{out}/metrics")
    return chances
