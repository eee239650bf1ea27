"""Properties of the refresh, streaming, ordering and split jobs."""

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from firstpitch.operators import games as G
from firstpitch.operators.ordering import trailing_mean, with_positions
from firstpitch.plans import jobs
from firstpitch.models.training import training_split
from firstpitch.session import run_folder
from firstpitch.sources.tables import GAME_COLUMNS, KEY
from tests.helpers import rows_of


def _table(rows):
    return rows_of(r for r in rows)


def test_team_game_log_has_two_rows_per_game(spark, small_dir):
    games = jobs.stored_games(spark, small_dir)
    assert G.team_game_log(games).count() == 2 * games.count()


def _split_landing(folder, name, parts, shuffle_seed):
    import random

    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    random.Random(shuffle_seed).shuffle(rows)
    d = tempfile.mkdtemp(prefix=f"landing-{name}-", dir="/tmp")
    schema = pq.read_table(f"{folder}/{name}.parquet").schema
    import pyarrow as pa

    for i in range(parts):
        chunk = rows[i::parts]
        pq.write_table(pa.Table.from_pylist(chunk, schema=schema), os.path.join(d, f"part-{i:03d}.parquet"))
    return d


def test_refresh_stream_equals_batch_in_any_batching(spark, small_dir):
    from firstpitch.streaming.boxscores import RefreshStream

    stored, snap = jobs.stored_games(spark, small_dir), jobs.snapshot(spark, small_dir)
    accepted = jobs.accepted(spark, small_dir)
    latest = G.page_game_rows(G.latest_pages(accepted)).select(*GAME_COLUMNS)
    want = stored.join(latest.select("game_id"), "game_id", "left_anti").select(*GAME_COLUMNS).unionByName(latest)
    want_rows = _table(want.collect())
    landing = _split_landing(small_dir, "boxscore_pages", 5, shuffle_seed=3)
    out = run_folder(spark, "test_refresh_stream")
    s = RefreshStream(spark, out, stored, snap)
    s.run(landing, f"{out}/cp", max_files=2)
    assert _table(s.games().collect()) == want_rows
    # a restart finds nothing new and changes nothing
    s.run(landing, f"{out}/cp", max_files=2)
    assert _table(s.games().collect()) == want_rows
    # the leaderboard and results follow the final table
    from firstpitch.operators import rates as RT
    from firstpitch.operators import results as RS

    board = RT.leaderboard(RT.team_stats(want))
    assert _table(s.leaderboard().select(*board.columns).collect()) == _table(board.collect())
    settled = RS.settle(RT.predict_matchups(want, snap), want)
    assert _table(s.settled().collect()) == _table(settled.collect())


def test_moved_and_undated_games_are_listed_once(spark):
    # Made-up scoreboards: game 1 moves from the 1st to the 9th, game 2 gets its date late.
    from firstpitch.sources.tables import SCOREBOARD_PAGES
    from firstpitch.streaming.scoreboards import ScoreboardStream

    out = run_folder(spark, "test_moved_games")
    stream = ScoreboardStream(spark, out)
    fetches = [(1, 1, [1, 3]), (2, None, [2]), (3, 9, [1]), (4, 2, [2]), (5, 1, [4])]
    for page, day, games in fetches:
        body = '{"events":[' + ",".join(f'{{"id":"{g}"}}' for g in games) + "]}"
        row = (page, "L", day and dt.date(2026, 5, day), dt.datetime(2026, 5, 1, page), "", body)
        spark.createDataFrame([row], SCOREBOARD_PAGES).coalesce(1).write.mode("append").parquet(f"{out}/landed")
        stream.run(f"{out}/landed", f"{out}/checkpoint")
        if page == 2:
            assert {r.game_id: r.game_date for r in stream.games().collect()}[2] is None
    found = sorted((r.game_id, r.game_date.day, r.listings) for r in stream.games().collect())
    assert found == [(1, 9, 2), (2, 2, 2), (3, 1, 1), (4, 1, 1)]


def test_positions_match_a_single_sorted_list(spark):
    rows = [(d % 5, (d * 7919) % 101 if d % 9 else None, d % 2) for d in range(600)]
    df = spark.createDataFrame(rows, "k int, g int, hit long").repartition(7)
    order = [F.col("k").asc(), F.col("g").asc_nulls_last()]
    # ties in (k, g) are allowed; compare per-tie multisets via running sums at tie ends
    got = with_positions(df.withColumn("u", F.monotonically_increasing_id()), order + [F.col("u").asc()], "pos", {"wins": "hit"}, partitions=5)
    got = trailing_mean(got.withColumn("pct", F.col("wins") / F.col("pos")), "pos", "pct", "smooth", 7, block=50)
    out = sorted(got.select("pos", "wins", "pct", "smooth").collect())
    assert [r.pos for r in out] == list(range(1, 601))
    pcts = [r.pct for r in out]
    for i, r in enumerate(out):
        lo = max(0, i - 6)
        assert abs(r.smooth - sum(pcts[lo : i + 1]) / (i + 1 - lo)) < 1e-9
    assert out[-1].wins == sum(h for _, _, h in rows)


def test_split_ignores_order_and_partitioning(spark, small_dir):
    ts = jobs.training_set(spark, small_dir)
    a = {r.game_id: r.split for r in training_split(ts).collect()}
    b = {r.game_id: r.split for r in training_split(ts.repartition(5).orderBy(F.rand(1))).collect()}
    assert a == b
    n = len(a)
    test = sum(1 for v in a.values() if v == "test")
    assert abs(test - 0.2 * n) <= max(3 * (0.16 * n) ** 0.5, 1)
