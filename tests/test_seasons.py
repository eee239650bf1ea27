"""Reports of every date, the first run, the backtest and projected starters, against
plain Python. Where rows are written out they are made up for the test."""

import datetime as dt
import shutil
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from firstpitch.operators.starters import starter_first_innings, starter_matchups
from firstpitch.plans import history, jobs, model_jobs
from firstpitch.session import run_folder
from firstpitch.sources.tables import GAMES
from tests.helpers import rows_of

LABELS = ["Strong", "Medium", "Caution", "Weak", "All"]


def test_report_history_counts_every_date(spark, small_dir):
    out = run_folder(spark, "test_history")
    found = {(r.report_date, r.high_only, r.scope, r.confidence_label): tuple(r)[4:] for r in history.report_history(spark, small_dir, out=out).collect()}
    scored = jobs.scored_games(spark, small_dir).collect()
    day, last = min(r.game_date for r in scored), max(r.game_date for r in scored)
    rate = lambda n, total, label: round(n / total * 100, 2) if total else 0.0 if label == "All" else None
    want = {}
    while day <= last:
        for high in (False, True):
            for scope, rows in (("daily", [r for r in scored if r.game_date == day]), ("cumulative", [r for r in scored if r.game_date <= day])):
                for label in LABELS:
                    part = [r for r in rows if label in (r.confidence_label, "All") and (not high or r.tier >= 3)]
                    if part or scope == "daily":
                        wins, hits = sum(r.prediction_result == "✅ HIT" for r in part), sum(r.model_correct for r in part)
                        want[day, high, scope, label] = (len(part), wins, hits, rate(wins, len(part), label), rate(hits, len(part), label))
        day += dt.timedelta(days=1)
    assert found.keys() == want.keys()
    for key, row in want.items():
        assert found[key] == pytest.approx(row, abs=0.0051), key
    picks = spark.read.parquet(f"{out}/picks")
    assert picks.filter("high_only = 'false'").count() == len(scored) and picks.filter("high_only = 'true'").count() == sum(r.tier >= 3 for r in scored)
    assert spark.read.parquet(f"{out}/win_curve").count() == picks.count()


def test_report_history_equals_single_reports(spark, small_dir):
    day = sorted(r.game_date for r in jobs.scored_games(spark, small_dir).select("game_date").collect())[50]
    rows = history.report_history(spark, small_dir, day).filter("not high_only and confidence_label != 'All'")
    columns = ["confidence_label", "total", "wins", "model_hits", "real_win_pct", "model_hit_pct"]
    for scope, report in (("daily", jobs.daily_by_confidence), ("cumulative", jobs.cumulative_by_confidence)):
        assert rows_of(rows.filter(F.col("scope") == scope).select(columns).collect()) == rows_of(report(spark, small_dir, day).select(columns).collect())


def test_first_run_needs_pages_alone_and_repeats(spark, small_dir, tmp_path):
    shutil.copyfile(f"{small_dir}/boxscore_pages.parquet", tmp_path / "boxscore_pages.parquet")
    out = run_folder(spark, "test_first_run")
    names = ["boxscores", "team_snapshot", "predictions", "results", "training", "quarantine/boxscore_pages", "report"]
    tables = lambda: {name: rows_of(spark.read.parquet(f"{out}/{name}").collect()) for name in names}
    first = rows_of(history.first_run(spark, str(tmp_path), out).collect())
    before = tables()
    assert rows_of(history.first_run(spark, str(tmp_path), out).collect()) == first and tables() == before
    games = jobs.backfill(spark, small_dir)
    assert len(first) == games.filter("status != 'pending'").count() and before["boxscores"] == rows_of(games.select(spark.read.parquet(f"{out}/boxscores").columns).collect())
    counts = {r.name: r["rows"] for r in spark.read.parquet(f"{out}/report").collect()}
    assert counts["results"] == counts["training"] == len(first) and counts["boxscores"] == len(before["boxscores"])


def test_backtest_looks_at_earlier_months_only(spark, mid_dir):
    games = jobs.stored_games(spark, mid_dir)
    predicted, models = model_jobs.backtest(games)
    rows = predicted.collect()
    months = Counter(r.month for r in rows)
    finals = Counter(r.month for r in games.filter("status = 'final'").select(F.trunc("game_date", "month").alias("month")).collect())
    assert months == Counter({m: n for m, n in finals.items() if m != min(finals)})
    assert all(r.train_games == sum(n for m, n in finals.items() if m < r.month) for r in rows)
    # Always predicting the commonest label so far is hardly better.
    labels, right = defaultdict(list), 0
    for r in model_jobs.labelled_as_of(games).withColumn("month", F.trunc("game_date", "month")).collect():
        labels[r.month].append(r.nrfi_hit)
    for month in months:
        before = [x for m, part in labels.items() if m < month for x in part]
        right += labels[month].count(int(2 * sum(before) >= len(before)))
    n = len(rows)
    assert sum(r.prediction == r.nrfi_hit for r in rows) / n >= right / n - 0.05 - n**-0.5
    assert models.count() == len(months)


def game(number, day, away, home, runs, status="final"):
    innings = [[r, *[None] * 8] for r in runs]
    known = status == "final"
    return number, dt.date(2026, 5, day), away, home, "", "", 1, 2, *innings, status, int(sum(runs) > 0) if known else None


def test_backtest_with_one_label(spark):
    rows = [(i, dt.date(2026, 4 + i % 2, 1 + i), "a", "b", "", "", 1, 1, [0] * 9, [0] * 9, "final", 0) for i in range(8)]
    predicted, _ = model_jobs.backtest(spark.createDataFrame(rows, GAMES))
    assert [(r.train_games, r.prediction) for r in predicted.collect()] == [(4, 1)] * 4
    assert model_jobs.backtest(spark.createDataFrame([], GAMES))[0].count() == 0


def test_starters_of_matchups_and_their_first_innings(spark):
    games = spark.createDataFrame(
        [game(1, 1, "A", "B", (0, 1)), game(2, 2, "A", "B", (2, 0)), game(3, 3, "B", "A", (0, 0)), game(4, 4, "A", "B", (0, 0)), game(5, 4, "A", "B", (0, 0)), game(6, 5, "A", "B", (0, 0), "pending")],
        GAMES,
    )
    starts = [(1, 1, "A", "Ann"), (2, 1, "A", "Ann"), (1, 2, "A", "Ann"), (2, 2, "A", "Bob"), (1, 3, "A", "Ann"), (1, 4, "A", "Ann"), (1, 5, "A", "Ann"), (1, 2, "B", "Cas"), (1, 9, "B", "Cas")]
    starts = spark.createDataFrame([(f, i, dt.date(2026, 5, d), t, p, "R", "1-0", 2.5) for i, (f, d, t, p) in enumerate(starts)], "file_id long, block_no int, game_date date, team string, pitcher_name string, throws string, record string, era double")
    found = {(r.team, r.pitcher_name): tuple(r)[2:] for r in starter_first_innings(games, starts).collect()}
    # Ann: one run allowed on the 1st, none on the 3rd; the 2nd is disputed, the 4th a doubleheader, the 5th unplayed.
    assert found == {("A", "Ann"): (2, 1, 1, 50.0), ("B", "Cas"): (1, 0, 2, 0.0)}
    matchups = games.select("game_date", "away_team", "home_team", F.lit(50.0).alias("predicted_nrfi_probability")).distinct()
    sides = starter_matchups(matchups, starts).collect()
    assert Counter((r.game_date.day, r.side) for r in sides) == Counter({(d, s): 2 if (d, s) in ((1, "away"), (2, "away")) else 1 for d in range(1, 6) for s in ("away", "home")})
    assert {(r.game_date.day, r.side) for r in sides if r.pitcher_name is None} == {(1, "home"), (3, "away"), (4, "home"), (5, "home")}


def test_starters_join_codes_within_their_league(spark, mid_dir):
    named = jobs.named_starts(spark, mid_dir)
    codes = {}
    for r in spark.read.parquet(f"{mid_dir}/team_codes.parquet").collect():
        codes.setdefault((r.league, r.team_code), []).append(r.team)
    leagues = {r.file_id: r.league for r in spark.read.parquet(f"{mid_dir}/starter_grids.parquet").select("file_id", "league").collect()}
    want = Counter((r.file_id, r.block_no, t) for r in jobs.normalize_starters(spark, mid_dir).collect() for t in codes.get((leagues[r.file_id], r.team), []))
    assert Counter((r.file_id, r.block_no, r.team) for r in named.collect()) == want and want
