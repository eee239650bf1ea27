"""Audits and stored tables against plain Python over the same tables, and pages and
bodies made up for the test."""

import datetime as dt
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from firstpitch.operators.games import export_wide
from firstpitch.plans import jobs
from firstpitch.session import run_folder
from firstpitch.sources.tables import GAMES
from firstpitch.streaming import boxscores

AS_OF = dt.date(2026, 8, 16)


@pytest.fixture(scope="module")
def landed(spark, mid_dir):
    """Accepted pages by game, oldest first, without repeats."""
    games = defaultdict(list)
    for r in sorted(jobs.parse_boxscore_pages(spark, mid_dir).collect(), key=lambda r: (r.fetched_at, r.page_id)):
        games[r.game_id].append(r)
    return games


def status(page):
    if page.innings_state == "missing":
        return "missing"
    return "pending" if page.innings_state == "pending" or None in (page.away_innings[0], page.home_innings[0]) else "final"


def test_stored_games_are_typed(spark, mid_dir):
    stored = {r.game_id: r for r in spark.read.parquet(f"{mid_dir}/boxscores.parquet").collect()}
    for r in jobs.read_stored_boxscores(spark, mid_dir).collect():
        row = stored[r.game_id]
        value = lambda text: int(float(text)) if re.fullmatch(r"[0-9]+(\.[0-9]*)?", (text or "").strip()) else None
        assert r.away_innings == [value(row[f"away_{i}th"]) for i in range(1, 10)]
        first = row["away_1th"], row["home_1th"]
        want = "pending" if "Pending" in first else "missing" if None in map(value, first) else "final"
        assert r.status == want and r.yrfi == (int(sum(map(value, first)) > 0) if want == "final" else None)


def test_fetch_history(spark, mid_dir, landed):
    pages = {r.page_id: r for r in spark.read.parquet(f"{mid_dir}/boxscore_pages.parquet").select("page_id", "game_id", "fetched_at").collect()}
    times = defaultdict(list)
    for r in pages.values():
        times[r.game_id].append(r.fetched_at)
    for r in jobs.page_fetch_history(spark, mid_dir).collect():
        ok = [p for p in landed[r.game_id] if p.innings_state == "ok"]
        shown = {(p.away_score, p.home_score, *p.away_innings, *p.home_innings) for p in ok}
        assert (r.fetches, r.accepted, r.distinct_results) == (len(times[r.game_id]), len(landed[r.game_id]), len(shown))
        assert (r.first_fetched_at, r.last_fetched_at) == (min(times[r.game_id]), max(times[r.game_id]))


def test_corrections_backlog_and_missing_games(spark, mid_dir, landed):
    stored = {r.game_id: r for r in jobs.read_stored_boxscores(spark, mid_dir).collect()}
    latest = {g: pages[-1] for g, pages in landed.items() if pages}
    facts = lambda r: (r.away_score, r.home_score, r.away_innings, r.home_innings)
    changed = {g for g, r in stored.items() if r.status == "final" and g in latest and status(latest[g]) == "final" and facts(r) != facts(latest[g])}
    assert {r.game_id for r in jobs.late_corrections(spark, mid_dir).collect()} == changed
    backlog = {g for g, r in stored.items() if r.status == "pending" and r.game_date < AS_OF}
    assert {r.game_id for r in jobs.pending_backlog(spark, mid_dir).collect()} == backlog
    unfetched = {r.game_id for r in jobs.scoreboard_games(spark, mid_dir).collect()} - {g for g, pages in landed.items() if pages}
    assert {r.game_id for r in jobs.unfetched_games(spark, mid_dir).collect()} == unfetched
    urls = [r.url for r in jobs.refetch_urls(spark, mid_dir).select("url").collect()]
    assert len(urls) == len(set(urls)) and {int(u.rsplit("/", 1)[1]) for u in urls} <= backlog | unfetched


def test_wide_export(spark):
    day = dt.date(2026, 5, 1)
    rows = [(2, day, "A", "Z", "1-0", None, 3, None, [1, 0, *[None] * 7], [0] * 9, "final", 1), (1, day, "B", "C", None, None, None, None, [None] * 9, [None] * 9, "missing", None)]
    wide = {r.game_id: r for r in export_wide(spark.createDataFrame(rows, GAMES)).collect()}
    assert (wide[1].position, wide[1].away_1th, wide[1].yrfi, wide[1].away_score) == (1, None, None, "")
    assert (wide[2].position, wide[2].away_1th, wide[2].away_3th, wide[2].yrfi, wide[2].game_date) == (2, "1", "Pending", "1.0", "2026-05-01")


def test_snapshot_drift_and_sketches(spark, mid_dir):
    board = {r.team: r for r in jobs.team_leaderboard(spark, mid_dir).collect()}
    old = {r.team: r for r in spark.read.parquet(f"{mid_dir}/team_snapshot.parquet").collect()}
    drift = {r.team: r for r in jobs.snapshot_drift(spark, mid_dir).collect()}
    assert drift.keys() == board.keys() | old.keys()
    for team, r in drift.items():
        assert (r.in_snapshot, r.in_games) == (team in old, team in board)
        if team in old and team in board and old[team].nrfi_batting_rate is not None:
            assert r.delta_batting == pytest.approx(board[team].nrfi_batting_rate - old[team].nrfi_batting_rate)
    listed = defaultdict(set)
    for r in jobs.scoreboard_games(spark, mid_dir).collect():
        listed[r.game_date].add(r.game_id)
    approx = jobs.approx_distinct_games_by_date(spark, mid_dir).collect()
    assert len(approx) == len(listed) and all(abs(r[1] - len(listed[r[0]])) <= max(1, 0.1 * len(listed[r[0]])) for r in approx)
    chances = [r[0] for r in jobs.predict_games(spark, mid_dir).select("predicted_nrfi_probability").dropna().collect()]
    deciles = statistics.quantiles(chances, n=10, method="inclusive")
    found = sorted(r[1] for r in jobs.approx_probability_quantiles(spark, mid_dir).collect())
    assert all(min(abs(d - f) for f in found) < 1.0 for d in deciles)


def test_a_stopped_first_start_of_the_stream_goes_on(spark, small_dir, monkeypatch):
    stored, snapshot = jobs.stored_games(spark, small_dir), jobs.snapshot(spark, small_dir)
    out = run_folder(spark, "test_first_start")
    for step in ("cluster_by_date", "_team_counts", "_board"):  # each fails once, after the tables before it
        with monkeypatch.context() as patch:
            patch.setattr(boxscores, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                boxscores.RefreshStream(spark, out, stored, snapshot)
    stream = boxscores.RefreshStream(spark, out, stored, snapshot)
    assert stream.games().count() == stored.count() and stream.leaderboard().count() > 0
    assert stream.settled().count() == stored.filter(F.col("status") != "pending").count()
