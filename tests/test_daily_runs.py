"""Daily runs and streams that start from nothing, stop, go on, or take results back."""

import datetime as dt
import html
import shutil

import pytest
from pyspark.sql import functions as F

from firstpitch.functions.columns import html_unescape
from firstpitch.plans import jobs, stream_jobs
from firstpitch.session import run_folder
from firstpitch.sources.tables import BOXSCORE_PAGES, TEAM_SNAPSHOT, empty_games
from firstpitch.streaming.boxscores import RefreshStream
from tests.helpers import rows_of

DAY = dt.date(2026, 5, 1)


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda: spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.session.timeZone", before)


def page(number: int, game: int, hour: int, runs: str | None) -> tuple:
    """A made-up page: without runs it has no line score yet."""
    names = "".join(f'<h2 class="ScoreCell__TeamName">{name}{game}</h2>' for name in ("Away", "Home"))
    cells = "" if runs is None else "".join(f"<tr><td>X</td><td>{runs}</td></tr>" for _ in range(2))
    head = "<thead><tr><th></th><th>1</th></tr></thead>"
    table = "" if runs is None else f'<table class="Table Table--align-center">{head}<tbody>{cells}</tbody></table>'
    score = "" if runs is None else '<div class="Gamestrip__Score">3</div><div class="Gamestrip__Score">2</div>'
    return number, game, DAY, dt.datetime(2026, 5, 1, hour), "", names + score + table


def test_result_is_withdrawn_with_its_game(spark):
    snapshot = spark.createDataFrame([], TEAM_SNAPSHOT)
    stream = RefreshStream(spark, run_folder(spark, "test_withdrawn"), empty_games(spark), snapshot)
    found = []
    for number, runs in enumerate([None, "0", None]):
        stream.apply_batch(spark.createDataFrame([page(number, 7, number, runs)], BOXSCORE_PAGES), number)
        found.append((stream.games().first().status, stream.settled().count()))
    assert [n for _, n in found] == [0, 1, 0] and found[1][0] == "final"
    stream.apply_batch(spark.createDataFrame([page(2, 7, 2, None)], BOXSCORE_PAGES), 2)  # run again after a failure
    assert stream.games().count() == 1 and stream.settled().count() == 0


def test_team_counts_are_folded(spark, monkeypatch):
    from firstpitch.streaming import boxscores

    monkeypatch.setattr(boxscores, "FOLD", 2)
    stream = RefreshStream(spark, run_folder(spark, "test_folded"), empty_games(spark), spark.createDataFrame([], TEAM_SNAPSHOT))
    for number, runs in enumerate(["0", "1", "-", "0", "-", "-", "1", "0"]):
        pages = [] if runs == "-" else [page(number, number % 2, number, runs)]  # some batches bring no page
        stream.apply_batch(spark.createDataFrame(pages, BOXSCORE_PAGES), number)
    rates = {r.team: r.nrfi_batting_rate for r in stream.leaderboard().collect()}
    assert rates == {"Away0": 0.0, "Home0": 0.0, "Away1": 100.0, "Home1": 100.0}


def test_stream_goes_on_where_it_ended(spark, small_dir, tmp_path):
    for name in ("boxscores", "team_snapshot"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    landing = tmp_path / "boxscore_pages.parquet"
    landing.mkdir()
    out = run_folder(spark, "test_continued")

    def land(*pages):
        frame = spark.createDataFrame(list(pages), BOXSCORE_PAGES).coalesce(1)
        frame.write.mode("append").parquet(f"{tmp_path}/new")
        for file in (tmp_path / "new").glob("*.parquet"):
            shutil.copy(file, landing)

    def made_up():
        games = stream_jobs.refresh_stream(spark, f"{tmp_path}", out)
        return {r.game_id: r.status for r in games.filter(F.col("game_id") < 0).collect()}

    land(page(-1, -1, 1, "0"))
    assert made_up() == {-1: "final"}
    land(page(-2, -2, 2, "1"))
    assert made_up() == {-1: "final", -2: "final"}


def test_runs_ignore_the_time_zone(spark, small_dir, new_york):
    def results():
        window = jobs.refresh_window(spark, small_dir)
        replayed = jobs.replay_daily_refresh(spark, small_dir, last_run=jobs.RUN_DATE + dt.timedelta(days=9))
        return rows_of(window.collect()), rows_of(replayed.collect()), rows_of(jobs.daily_refresh(spark, small_dir).collect())

    before = results()
    new_york()
    assert results() == before


def test_daily_refresh_starts_from_nothing_and_keeps_its_table(spark, mid_dir, tmp_path):
    for name in ("boxscore_pages", "scoreboard_pages", "team_snapshot"):
        shutil.copy(f"{mid_dir}/{name}.parquet", tmp_path)
    table = f"{run_folder(spark, 'test_first_run')}/boxscores"
    first = {r.game_id for r in jobs.daily_refresh(spark, f"{tmp_path}", dt.date(2026, 5, 1), table).select("game_id").collect()}
    second = {r.game_id for r in jobs.daily_refresh(spark, f"{tmp_path}", dt.date(2026, 5, 9), table).select("game_id").collect()}
    assert first and first < second


def test_report_of_a_chosen_day_and_tiers(spark, small_dir):
    scored = jobs.scored_games(spark, small_dir)
    day = scored.filter("tier >= 3").agg(F.min("game_date")).first()[0]
    expected = scored.filter((F.col("game_date") == day) & (F.col("tier") >= 3)).count()
    assert jobs.daily_record(spark, small_dir, day, high_only=True).first().games == expected > 0
    assert jobs.daily_picks(spark, small_dir, day, high_only=True).count() == expected
    assert jobs.win_curve(spark, small_dir, day, high_only=True).count() == expected


def test_character_references(spark):
    texts = ["a&#241;b&eacute;&amp;lt;x", "& &;&bogus; &#x1F525;", "&#55296;|&#99999999999999999999;", "plain", "&Ccaron;&nbsp;&#39;"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(html_unescape("t")).collect()
    assert [r[0] for r in rows] == [html.unescape(t) for t in texts]
