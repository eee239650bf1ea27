"""The dashboard's saved models: reports on them against plain Python over their predictions."""

import pytest

from firstpitch.plans import jobs, model_jobs


def scores(rows, label="nrfi_hit"):
    """accuracy, and precision and recall of class 1."""
    right = sum(r[label] == r.prediction for r in rows)
    both = sum(r[label] == r.prediction == 1 for r in rows)
    called, real = sum(r.prediction for r in rows), sum(r[label] for r in rows)
    return right / len(rows), both / called if called else 0.0, both / real if real else 0.0


@pytest.fixture(scope="module")
def held_out(spark, mid_dir):
    jobs.settle_results(spark, mid_dir)  # writes a counted table, which must not keep models from being used
    return {name: getattr(model_jobs, f"train_{name}")(spark, mid_dir).collect() for name in ("logistic", "forest", "boosted")}


def test_models_are_compared_on_one_split(spark, mid_dir, held_out):
    split = {r.game_id: r.split for r in model_jobs.training_split(spark, mid_dir).collect()}
    test = {g for g, s in split.items() if s == "test"}
    train = [r.nrfi_hit for r in jobs.training_set(spark, mid_dir).collect() if split[r.game_id] == "train"]
    common = int(2 * sum(train) > len(train))
    names = {"logistic": "logistic", "random_forest": "forest", "boosted": "boosted"}
    for r in model_jobs.compare_models(spark, mid_dir).collect():
        rows = held_out[names[r.model]]
        assert {x.game_id for x in rows} == test and (r.n_train, r.n_test) == (len(train), len(test))
        assert (r.accuracy, r.precision, r.recall) == pytest.approx(scores(rows))
        assert r.accuracy >= sum(x.nrfi_hit == common for x in rows) / len(rows) - 0.05


def test_reports_on_the_saved_forest(spark, mid_dir, held_out):
    cells = {(r.actual, r.predicted): r["count"] for r in model_jobs.model_confusion_matrix(spark, mid_dir).collect()}
    assert cells == {(a, p): sum((r.nrfi_hit, r.prediction) == (a, p) for r in held_out["forest"]) for a in (0, 1) for p in (0, 1)}
    saved = {r.game_id: r.prediction for r in model_jobs.score_saved_model(spark, mid_dir).collect()}
    assert all(saved[r.game_id] == r.prediction for r in held_out["forest"])
    scored = [r for r in model_jobs.scored_games_model(spark, mid_dir).collect() if r.prediction_result != "Pending"]
    assert all(saved[r.game_id] == r.model_prediction for r in scored if r.game_id in saved)
    day = max(r.game_date for r in scored)
    report = {r.scope: (r.games, r.picks) for r in model_jobs.model_report(spark, mid_dir).collect()}
    for scope, rows in (("daily", [r for r in scored if r.game_date == day]), ("cumulative", scored)):
        assert report[scope] == (len(rows), sum(r.model_prediction for r in rows))


def test_pseudo_labels_are_learned(spark, mid_dir):
    rows = model_jobs.train_pseudo_logistic(spark, mid_dir).collect()
    assert scores(rows, "pseudo_label")[0] >= 0.95
