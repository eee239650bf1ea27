"""Spark parsers against plain-Python references, on landed tables (with the
odd copy's nulls and repeats) and on pages written for the test."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firstpitch.sources.boxscore_html import boxscore_rejects, parse_boxscore_pages, with_visible_part
from firstpitch.sources.tables import BOXSCORE_PAGES, read_table
from tests.reference_parsers import parse_page

FIELDS = [
    "away_team",
    "home_team",
    "away_record",
    "home_record",
    "away_score",
    "home_score",
    "innings_state",
    "away_innings",
    "home_innings",
]


def _arrow(folder, name, cols):
    return pq.read_table(f"{folder}/{name}.parquet", columns=cols).to_pylist()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_boxscore_pages_match_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    pages = read_table(spark, folder, "boxscore_pages")
    got = {r["page_id"]: r.asDict() for r in parse_boxscore_pages(pages).collect()}
    rejected = {r["page_id"]: r["n_team_names"] for r in boxscore_rejects(pages).collect()}
    seen = set()
    for row in _arrow(folder, "boxscore_pages", ["page_id", "html"]):
        pid = row["page_id"]
        if pid in seen:
            continue
        seen.add(pid)
        want = parse_page(row["html"])
        if want["n_team_names"] < 2:
            assert rejected[pid] == want["n_team_names"], pid
            assert pid not in got
            continue
        assert pid not in rejected
        for f in FIELDS:
            assert got[pid][f] == want[f], (pid, f, got[pid][f], want[f])
    assert set(got) | set(rejected) == seen
    assert not set(got) & set(rejected)


def test_invented_pages(spark):
    # Made-up pages for the test: entities, an icon in a score, a comment
    # hiding a fake team name, a 7-inning game, an error page, no thead.
    page = (
        '<h2 class="ScoreCell__TeamName">\tAces &amp; Co </h2><!-- <h2 class="ScoreCell__TeamName">X</h2> -->'
        '<h2 class="ScoreCell__TeamName">Bees</h2>'
        '<div class="Gamestrip__Record">3-1, 2-0 Away</div><div class="Gamestrip__Record">1-3, 1-1 Home</div>'
        '<div class="Gamestrip__Score">2<svg class="Gamestrip__WinnerIcon"></svg></div>'
        '<div class="Gamestrip__Score">&mdash;</div>'
        '<table class="Table Table--align-center"><thead><tr><th></th><th>1</th><th>2</th></tr></thead>'
        "<tbody><tr><td>AAA</td><td>0</td><td>2</td></tr><tr><td>BBB</td><td>1</td><td>X</td></tr></tbody></table>"
    )
    error = '<h2 class="ScoreCell__TeamName">Aces</h2><div class="Error">no game</div>'
    broken = page.replace("<thead>", "").replace("</thead>", "")
    rows = [(1, 10, dt.date(2025, 4, 1), dt.datetime(2025, 4, 1, 20), "u", page),
            (2, 11, dt.date(2025, 4, 1), dt.datetime(2025, 4, 1, 20), "u", error),
            (3, 12, dt.date(2025, 4, 1), dt.datetime(2025, 4, 1, 20), "u", broken),
            (1, 10, dt.date(2025, 4, 1), dt.datetime(2025, 4, 1, 20), "u", page)]
    pages = spark.createDataFrame(rows, BOXSCORE_PAGES)
    got = {r["page_id"]: r for r in parse_boxscore_pages(pages).collect()}
    assert set(got) == {1, 3}
    p = got[1]
    assert (p.away_team, p.home_team, p.away_record, p.home_record) == ("Aces & Co", "Bees", "3-1", "1-3")
    assert (p.away_score, p.home_score, p.innings_state) == (2, None, "ok")
    assert p.away_innings == [0, 2] + [None] * 7 and p.home_innings == [1, 0] + [None] * 7
    assert got[3].innings_state == "missing" and got[3].away_innings == [None] * 9
    assert [r.n_team_names for r in boxscore_rejects(pages).collect()] == [1]


def test_only_the_part_of_a_page_that_matters_is_parsed(spark):
    # Made-up pages for the test: players' tables below the linescore, which need no
    # parsing, and pages where something below it does matter.
    names = '<h2 class="ScoreCell__TeamName">Aces</h2><h2 class="ScoreCell__TeamName">Bees</h2>'
    score = '<div class="Gamestrip__Score">3</div>'
    innings = "<tr><td>A</td><td>2</td></tr>"
    line = f'<table class="Table Table--align-center"><thead><tr><th></th><th>1</th></tr></thead><tbody>{innings * 2}</tbody></table>'
    players = "<table><tr><td>B. Unt</td></tr></table>" * 50
    pages = [
        names + score + line + players,
        score + line + players + names,
        names + line + players + score,
        players + names + score + line,
        f"<!-- {names}{line} -->{names}{score}{line}{players}",
        f"<!-- {line}{players} -->{names}{score}",
        f'{names}{line.replace("</tbody>", "</tbody><script>")}</script></table>{players}',
        f'{names}<div class="Gamestrip__Score">4{line}5</div>{players}',
        names + score + players,
    ]
    rows = [(i, i, dt.date(2026, 8, 1), dt.datetime(2026, 8, 1), "", page) for i, page in enumerate(pages)]
    df = spark.createDataFrame(rows, BOXSCORE_PAGES)
    part = {r["page_id"]: r["_page"] for r in with_visible_part(df).collect()}
    assert part[0] == names + score + line
    got = {r["page_id"]: r for r in parse_boxscore_pages(df).collect()}
    for i, page in enumerate(pages):
        want = parse_page(page)
        assert {f: got[i][f] for f in FIELDS} == {f: want[f] for f in FIELDS}, i
