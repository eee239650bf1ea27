"""Classifiers on separable made-up data, save and load, and metrics."""

import random

from pyspark.sql import functions as F

from firstpitch.models import training as M
from firstpitch.session import run_folder


def _separable(spark, n=400):
    # Made-up feature rows: the label is 1 exactly when the probability >= 50.
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        bat, pit = rnd.uniform(40, 95), rnd.uniform(40, 95)
        p = round(bat * pit / 100, 2)
        rows.append((i, p, bat, pit, int(p >= 50)))
    return spark.createDataFrame(
        rows, "game_id long, predicted_nrfi_probability double, away_nrfi_batting_rate double, home_nrfi_pitching_rate double, nrfi_hit int"
    )


def test_models_learn_separable_labels_and_reload(spark):
    df = M.training_split(_separable(spark))
    train, test = df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")
    for est in (M.logistic(train.count()), M.forest(), M.boosted()):
        model = M.fit(train, est)
        scored = M.predict(model, test)
        acc = M.metrics(scored).first().accuracy
        assert acc >= 0.9, (type(est).__name__, acc)
        path = M.save(model, f"{run_folder(spark, 'test_models')}/m")
        again = M.predict(M.load(path), test)
        a = {r.game_id: r.prediction for r in scored.collect()}
        b = {r.game_id: r.prediction for r in again.collect()}
        assert a == b


def test_training_rows_are_dealt_to_all_cores(spark):
    for rows, tasks in ((500, 1), (12_000, 3)):
        dealt = M.dealt(spark.range(0, rows, 1, 1).withColumnRenamed("id", "game_id"), rows)
        parts = dealt.rdd.map(lambda r: r.game_id).glom().collect()
        assert len(parts) == tasks and all(parts) and all(part == sorted(part) for part in parts)
        assert sorted(game for part in parts for game in part) == list(range(rows))


def test_metrics_and_confusion_matrix(spark):
    rows = [(1, 1), (1, 0), (0, 1), (0, 0), (1, 1)]
    df = spark.createDataFrame(rows, "nrfi_hit int, prediction int")
    m = M.metrics(df).first()
    assert (m.rows, m.accuracy, m.precision, m.recall) == (5, 0.6, 2 / 3, 2 / 3)
    cm = {(r.actual, r.predicted): r["count"] for r in M.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    empty = M.metrics(df.limit(0)).first()
    assert (empty.rows, empty.accuracy, empty.precision, empty.recall) == (0, 0.0, 0.0, 0.0)
    assert sorted(r["count"] for r in M.confusion_matrix(df.limit(0)).collect()) == [0, 0, 0, 0]
