"""Game histories and pitcher records against plain Python over the landed pages."""

import datetime as dt
import re
from collections import defaultdict
from html import unescape

from firstpitch.operators.games import backfill_boxscores
from firstpitch.operators.pages import games_as_of
from firstpitch.plans import history, jobs
from firstpitch.sources.tables import GAME_COLUMNS
from tests.helpers import rows_of


def test_versions_restore_the_table_of_any_time(spark, mid_dir):
    versions = history.game_versions(spark, mid_dir)
    pages = jobs.parse_boxscore_pages(spark, mid_dir)
    for time in (dt.datetime(2025, 5, 1), dt.datetime(2026, 7, 3, 12), dt.datetime(2027, 1, 1)):
        want = backfill_boxscores(pages.filter(f"fetched_at <= timestamp_ntz'{time}'"))
        assert rows_of(games_as_of(versions, time).collect()) == rows_of(want.collect())
    games = defaultdict(list)
    for r in sorted(versions.collect(), key=lambda r: (r.game_id, r.version)):
        games[r.game_id].append(r)
    assert sum(r.pages for rows in games.values() for r in rows) == pages.count()
    for rows in games.values():
        assert [r.version for r in rows] == list(range(1, len(rows) + 1)) and rows[-1].valid_to is None
        for one, two in zip(rows, rows[1:], strict=False):
            assert one.valid_to == two.valid_from and any(one[c] != two[c] for c in GAME_COLUMNS)


def test_pitcher_seasons(spark, mid_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{mid_dir}/boxscore_pages.parquet").collect()}
    latest = {}
    for r in sorted(jobs.parse_boxscore_pages(spark, mid_dir).collect(), key=lambda r: (r.fetched_at, r.page_id)):
        latest[r.game_id] = r
    text = lambda html: unescape(re.sub("<[^>]*>", "", html)).strip()
    want = defaultdict(lambda: [set(), 0, 0, 0, 0, ()])
    for r in latest.values():
        if r.innings_state != "ok" or None in (r.away_innings[0], r.home_innings[0]):
            continue
        html = re.sub("(?s)<!--.*?-->", "", pages[r.page_id])
        tables = [t for t in re.findall("(?s)<table.*?</table>", html) if [text(x) for x in re.findall("(?s)<th[ >].*?</th>", t)][:1] == ["Pitchers"]]
        for table, team, runs in zip(tables, (r.away_team, r.home_team), (r.home_innings[0], r.away_innings[0]), strict=False):
            heads, first = [text(x) for x in re.findall("(?s)<th[ >].*?</th>", table)], True
            for row in re.findall("(?s)<tr[ >].*?</tr>", table.split("<tbody")[1]):
                cells = dict(zip(heads, [text(x) for x in re.findall("(?s)<td[ >].*?</td>", row)], strict=False))
                link = re.search(r'<a [^>]*href="([^"]*)"[^>]*>(.*?)</a>', row)
                number = link and re.search("/id/([0-9]+)", link[1])
                if not number or not re.fullmatch(r"[0-9]+(\.[012])?", cells.get("IP", "")):
                    continue
                whole, _, part = cells["IP"].partition(".")
                record = want[r.game_date.year, team, int(number[1])]
                record[0].add(r.game_id)
                record[1] += first
                record[2] += first and runs == 0
                record[3] += 3 * int(whole) + int(part or 0)
                record[4] += int(cells["ER"]) if cells["ER"].isdigit() else 0
                record[5] = max(record[5], (r.game_date, r.game_id, text(link[2])))
                first = False
    found = {tuple(r)[:3]: r for r in history.pitcher_seasons(spark, mid_dir).collect()}
    assert found.keys() == want.keys() and found
    for key, (games, starts, scoreless, outs, runs, last) in want.items():
        r = found[key]
        assert tuple(r)[3:9] == (last[2], len(games), starts, scoreless, outs, runs)
        assert r.era is None if outs == 0 else abs(r.era - 27 * runs / outs) <= 0.0051


def test_filters_do_not_read_pages_again(spark):
    """Spark computes plain columns anew in every filter on them."""
    from firstpitch.sources.boxscore_html import HIDDEN, parse_boxscore_pages
    from firstpitch.sources.tables import BOXSCORE_PAGES

    found = parse_boxscore_pages(spark.createDataFrame([], BOXSCORE_PAGES).repartition(2))
    assert found.filter("innings_state = 'ok'")._jdf.queryExecution().optimizedPlan().toString().count(HIDDEN) == 1


def test_filters_do_not_read_pitching_lines_again(spark):
    from firstpitch.sources.pitching import pitching_lines
    from firstpitch.sources.tables import BOXSCORE_PAGES

    lines = pitching_lines(spark.createDataFrame([], BOXSCORE_PAGES).repartition(2))
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("<td") == 1
