"""Chances from both halves and from starters, against plain Newton steps."""

import datetime as dt

import numpy as np
import pytest

from firstpitch.models import chances as C
from firstpitch.plans import jobs, model_jobs
from firstpitch.sources.tables import GAMES


def newton(x, y, penalty):
    """The optimum of the summed log loss plus half the penalised squares."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    ridge = np.diag([penalty] * (len(w) - 1) + [0.0])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - y) + ridge @ w)
    return w


def test_both_halves_reach_the_optimum(spark, small_dir):
    log = jobs.team_game_log(spark, small_dir).filter("status = 'final'").collect()
    teams = {t: i for i, t in enumerate(sorted({r.team for r in log}))}
    x = np.zeros((len(log), 2 * len(teams)))
    for row, r in zip(x, log, strict=True):
        row[teams[r.team]] = row[len(teams) + teams[r.opponent]] = 1
    w = newton(x, np.array([r.scored for r in log]), 1.0)
    strength = lambda team, half: w[half * len(teams) + teams[team]] if team in teams else 0.0
    scoreless = lambda team, other: 100 / (1 + np.exp(w[-1] + strength(team, 0) + strength(other, 1)))
    found = model_jobs.both_halves_predictions(spark, small_dir).collect()
    assert len(found) == jobs.stored_games(spark, small_dir).select("game_date", "away_team", "home_team").distinct().count()
    for r in found:
        away, home = scoreless(r.away_team, r.home_team), scoreless(r.home_team, r.away_team)
        assert tuple(r)[3:] == pytest.approx((away, home, away * home / 100), abs=1e-4)


def game(number, day, away, home, runs, status="final"):
    known = status == "final"
    return number, day, away, home, "", "", 1, 2, [runs[0], *[None] * 8], [runs[1], *[None] * 8], status, int(sum(runs) > 0) if known else None


@pytest.mark.parametrize(("runs", "status", "chance"), [((0, 0), "final", 100.0), ((1, 2), "final", 0.0), ((0, 0), "pending", None)])
def test_both_halves_without_contrast(spark, runs, status, chance):
    rows = [game(i, dt.date(2026, 5, 1 + i % 2), "A", "B", runs, status) for i in range(4)]  # made-up doubleheaders
    found = C.both_halves(spark.createDataFrame(rows, GAMES)).collect()
    assert [(r.away_scoreless_pct, r.home_scoreless_pct) for r in found] == [(chance, chance)] * 2
    assert C.both_halves(spark.createDataFrame([], GAMES)).count() == 0


def test_starter_value_reaches_the_optimum(spark, mid_dir):
    cut = dt.date(2025, 12, 31)
    games = {r.game_id: r for r in model_jobs.labelled_as_of(jobs.stored_games(spark, mid_dir)).collect()}
    eras = {}
    for r in jobs.named_starts(spark, mid_dir).collect():
        eras.setdefault((r.team, r.game_date), []).extend([] if r.era is None else [r.era])
    mean = lambda values: sum(values) / len(values) if values else None
    given = {i: [mean(eras.get((t, r.game_date), [])) for t in (r.away_team, r.home_team)] for i, r in games.items()}
    early = [i for i, r in games.items() if r.game_date <= cut]
    fill = [mean([given[i][s] for i in early if given[i][s] is not None]) or 0.0 for s in (0, 1)]
    row = lambda i: [games[i].predicted_nrfi_probability, games[i].away_nrfi_batting_rate, games[i].home_nrfi_pitching_rate] + [fill[s] if given[i][s] is None else given[i][s] for s in (0, 1)]
    x, y = np.array([row(i) for i in early]), np.array([games[i].nrfi_hit for i in early])
    models = [newton(x[:, :n], y, 1.0) for n in (3, 5)]
    found = model_jobs.starter_value(spark, mid_dir).collect()
    assert {r.game_id for r in found} == games.keys() - set(early) and found
    for r in found:
        assert [r.away_era, r.home_era] == pytest.approx(given[r.game_id])
        want = [1 / (1 + np.exp(-np.array(row(r.game_id)[:n]) @ w[:n] - w[n])) for n, w in zip((3, 5), models, strict=True)]
        assert [r.team_chance, r.starter_chance] == pytest.approx(want, abs=1e-5)


def test_starter_value_with_one_outcome_or_no_past(spark):
    rows = [game(i, dt.date(2025 + i % 2, 5, 1 + i), "A", "B", (0, 0)) for i in range(6)]  # made up: nobody ever scores
    labelled = model_jobs.labelled_as_of(spark.createDataFrame(rows, GAMES))
    starts = spark.createDataFrame([("A", dt.date(2026, 5, 2), 3.5), ("A", dt.date(2026, 5, 2), None)], "team string, game_date date, era double")
    found = C.starter_value(labelled, starts, dt.date(2025, 12, 31)).orderBy("game_id").collect()
    assert [tuple(r)[2:] for r in found] == [(3.5, None, 1, 1.0, 1.0), (None, None, 1, 1.0, 1.0), (None, None, 1, 1.0, 1.0)]
    assert C.starter_value(labelled, starts, dt.date(2024, 12, 31)).count() == 0
