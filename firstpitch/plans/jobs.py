"""Report jobs: each takes a Spark session and a folder of landed tables and
returns a DataFrame. The folder holds one Parquet table per landed source:
boxscores, boxscore_pages, scoreboard_pages, starter_grids, team_snapshot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstpitch.operators import games as G
from firstpitch.operators import rates as RT
from firstpitch.operators import reports as RP
from firstpitch.operators import results as RS
from firstpitch.plans.store import stored
from firstpitch.session import finished, path_exists, run_folder, write_counted, written
from firstpitch.sources import tables as TB

# ---------------------------------------------------------------- inputs


def stored_games(spark: SparkSession, folder: str) -> DataFrame:
    """The stored game table as typed game rows."""
    return G.read_stored_boxscores(TB.read_table(spark, folder, "boxscores"))


def starting_games(spark: SparkSession, folder: str) -> DataFrame:
    """The stored games, or none on the first run, when no table is stored yet."""
    if not path_exists(spark, TB.table_path(folder, "boxscores")):
        return TB.empty_games(spark)
    return stored_games(spark, folder)


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return TB.read_snapshot(spark, folder)


def matchup_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return RT.predict_matchups(stored_games(spark, folder), snapshot(spark, folder))


def settled_results(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return RS.settle(matchup_predictions(spark, folder), stored_games(spark, folder), strict=strict)


def scored_table(spark: SparkSession, folder: str) -> DataFrame:
    """The scored table with the rule pick, written once per session in date
    order, so that a day's report skips the files of other days."""

    def build() -> DataFrame:
        preds = matchup_predictions(spark, folder)
        scored = RS.scored_games(preds, RS.settle(preds, stored_games(spark, folder)))
        return TB.cluster_by_date(scored).sortWithinPartitions("game_date", "game_id")

    return stored(spark, folder, "scored_games", build)


def _report_rows(spark: SparkSession, folder: str, day: _dt.date | None, high_only: bool) -> tuple[DataFrame, Column]:
    """The scored games a report draws on, and its day."""
    scored = scored_table(spark, folder)
    if day is None:
        on = RP.report_date(scored.filter(F.col("prediction_result") != F.lit("Pending")))
    else:
        on = F.lit(day)
    return RP.high_tiers(scored) if high_only else scored, on


# ---------------------------------------------------------------- games


def read_stored_boxscores(spark: SparkSession, folder: str) -> DataFrame:
    return stored_games(spark, folder)


def team_game_log(spark: SparkSession, folder: str) -> DataFrame:
    return G.team_game_log(stored_games(spark, folder))


def doubleheaders(spark: SparkSession, folder: str) -> DataFrame:
    return G.doubleheaders(stored_games(spark, folder))


# ---------------------------------------------------------------- rates


def team_stats(spark: SparkSession, folder: str) -> DataFrame:
    return RT.team_stats(stored_games(spark, folder))


def team_stats_settled(spark: SparkSession, folder: str) -> DataFrame:
    return RT.team_stats(stored_games(spark, folder), settled_only=True)


def team_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked teams; also writes them, in rank order, as a new team snapshot."""
    board = written(RT.leaderboard(team_stats(spark, folder)), "team_leaderboard", "leaderboard")
    in_order = board.orderBy("rank").select(TB.TEAM_SNAPSHOT.fieldNames())
    in_order.write.parquet(f"{run_folder(spark, 'team_leaderboard')}/team_snapshot.parquet")
    return board


def snapshot_drift(spark: SparkSession, folder: str) -> DataFrame:
    return RT.snapshot_drift(snapshot(spark, folder), RT.rated_teams(team_stats(spark, folder)))


def predict_games(spark: SparkSession, folder: str) -> DataFrame:
    games = stored_games(spark, folder)
    return RT.predict_games(games, RT.rated_teams(RT.team_stats(games)))


def predict_games_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return RT.predict_games_as_of(stored_games(spark, folder))


def predict_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Every matchup's prediction; also writes the predictions table."""
    return written(matchup_predictions(spark, folder), "predict_matchups", "predictions")


def latest_matchups(spark: SparkSession, folder: str, n: int = 425) -> DataFrame:
    """The last ``n`` matchups by date, home team, away team (a top-n report)."""
    preds = matchup_predictions(spark, folder)
    last = preds.orderBy(F.col("game_date").desc(), F.col("home_team").desc(), F.col("away_team").desc()).limit(n)
    from pyspark.sql import Window

    w = Window.orderBy("game_date", "home_team", "away_team")
    return last.select(
        F.row_number().over(w).cast("int").alias("position"),
        "game_date",
        "away_team",
        "home_team",
        "away_nrfi_batting_rate",
        "home_nrfi_pitching_rate",
        "predicted_nrfi_probability",
    )


# ---------------------------------------------------------------- results


def settle_results(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions settled by real first innings; also writes the results table
    and, beside it, how many games matched."""
    from firstpitch.plans.refresh import write_report

    out, results = run_folder(spark, "settle_results"), settled_results(spark, folder)
    write_report(spark, f"{out}/report", matched_games=write_counted(results, f"{out}/results"))
    return spark.read.schema(results.schema).parquet(f"{out}/results")


def settle_results_strict(spark: SparkSession, folder: str) -> DataFrame:
    return settled_results(spark, folder, strict=True)


def confident_results(spark: SparkSession, folder: str, cut: float = 65.0) -> DataFrame:
    return settled_results(spark, folder).filter(F.col("predicted_nrfi_probability") >= cut)


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Settled games with features and label; also writes the training table."""
    return written(RS.training_set(settled_results(spark, folder)), "training_set", "training")


def tier_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    return RS.tier_hit_rates(settled_results(spark, folder))


def scored_games(spark: SparkSession, folder: str) -> DataFrame:
    return scored_table(spark, folder)


def available_dates(spark: SparkSession, folder: str) -> DataFrame:
    return RP.available_dates(matchup_predictions(spark, folder))


# ---------------------------------------------------------------- reports


# Each report takes the day it is for (by default the latest settled one) and
# whether to keep only fireball tiers 3 to 5.


def daily_picks(spark: SparkSession, folder: str, day: _dt.date | None = None, high_only: bool = False) -> DataFrame:
    return RP.picks(*_report_rows(spark, folder, day, high_only))


def high_tier_picks(spark: SparkSession, folder: str, day: _dt.date | None = None) -> DataFrame:
    return daily_picks(spark, folder, day, high_only=True)


def daily_results(spark: SparkSession, folder: str, day: _dt.date | None = None, high_only: bool = False) -> DataFrame:
    return RP.picks(*_report_rows(spark, folder, day, high_only), with_results=True)


def best_bets(spark: SparkSession, folder: str, day: _dt.date | None = None, high_only: bool = False) -> DataFrame:
    return RP.best_bets(*_report_rows(spark, folder, day, high_only))


def daily_record(spark: SparkSession, folder: str, day: _dt.date | None = None, high_only: bool = False) -> DataFrame:
    return RP.daily_record(*_report_rows(spark, folder, day, high_only))


def cumulative_record(spark: SparkSession, folder: str, day: _dt.date | None = None, high_only: bool = False) -> DataFrame:
    return RP.cumulative_record(*_report_rows(spark, folder, day, high_only))


def cumulative_record_settled(spark: SparkSession, folder: str, day: _dt.date | None = None, high_only: bool = False) -> DataFrame:
    return RP.cumulative_record(*_report_rows(spark, folder, day, high_only), settled_only=True)


def daily_by_confidence(spark: SparkSession, folder: str, day: _dt.date | None = None, high_only: bool = False) -> DataFrame:
    return RP.daily_by_confidence(*_report_rows(spark, folder, day, high_only))


def cumulative_by_confidence(spark: SparkSession, folder: str, day: _dt.date | None = None, high_only: bool = False) -> DataFrame:
    return RP.cumulative_by_confidence(*_report_rows(spark, folder, day, high_only))


def daily_pick_rate(spark: SparkSession, folder: str, day: _dt.date | None = None, high_only: bool = False) -> DataFrame:
    return RP.daily_pick_rate(*_report_rows(spark, folder, day, high_only))


def cumulative_pick_rate(spark: SparkSession, folder: str, day: _dt.date | None = None, high_only: bool = False) -> DataFrame:
    return RP.cumulative_pick_rate(*_report_rows(spark, folder, day, high_only))


def win_curve(spark: SparkSession, folder: str, day: _dt.date | None = None, high_only: bool = False) -> DataFrame:
    return RP.win_curve(*_report_rows(spark, folder, day, high_only))


def curve_status(spark: SparkSession, folder: str, day: _dt.date | None = None, high_only: bool = False) -> DataFrame:
    return RP.curve_status(*_report_rows(spark, folder, day, high_only))


# ---------------------------------------------------------------- landing

# The run date of the daily refresh over the landed tables (the day after the
# stored table's as-of date) and the last day of landing data, for replays.
RUN_DATE = _dt.date(2026, 8, 16)
LAST_RUN_DATE = _dt.date(2026, 10, 31)


def parsed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed boxscore page row parsed once per session (no HTML kept)."""
    from firstpitch.sources.boxscore_html import parse_pages

    return stored(spark, folder, "parsed_pages", lambda: parse_pages(TB.read_pages(spark, folder)), ("boxscore_pages",))


def accepted(spark: SparkSession, folder: str) -> DataFrame:
    from firstpitch.sources.boxscore_html import accepted_pages

    return accepted_pages(parsed_pages(spark, folder))


def listings(spark: SparkSession, folder: str) -> DataFrame:
    from firstpitch.sources.scoreboard import scoreboard_games as parse

    return parse(TB.read_table(spark, folder, "scoreboard_pages"))


def scoreboard_games(spark: SparkSession, folder: str) -> DataFrame:
    return listings(spark, folder)


def scoreboard_rejects(spark: SparkSession, folder: str) -> DataFrame:
    from firstpitch.sources.scoreboard import scoreboard_rejects as rejects

    return rejects(TB.read_table(spark, folder, "scoreboard_pages"))


def parse_boxscore_pages(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spark, folder).dropDuplicates(["page_id"])


def boxscore_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return (
        parsed_pages(spark, folder)
        .filter(F.col("n_team_names") < 2)
        .select("page_id", "game_id", "game_date", "fetched_at", F.lit("team_names").alias("reason"), "n_team_names")
        .dropDuplicates(["page_id"])
    )


def duplicate_pages(spark: SparkSession, folder: str) -> DataFrame:
    from firstpitch.operators.audits import duplicate_pages as dups

    return dups(TB.read_table(spark, folder, "boxscore_pages").select("page_id", "game_id"))


def page_fetch_history(spark: SparkSession, folder: str) -> DataFrame:
    from firstpitch.operators.audits import page_fetch_history as history

    return history(parsed_pages(spark, folder))


def backfill(spark: SparkSession, folder: str) -> DataFrame:
    return G.backfill_boxscores(accepted(spark, folder))


def backfill_boxscores(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the game table from every landed page; writes the game table
    partitioned by game_date and the rejected pages to a quarantine table."""
    from firstpitch.plans.refresh import read_game_table, write_game_table, write_quarantine

    out = run_folder(spark, "backfill_boxscores")
    write_game_table(backfill(spark, folder), f"{out}/boxscores")
    write_quarantine(boxscore_rejects(spark, folder), f"{out}/quarantine/boxscore_pages")
    return read_game_table(spark, f"{out}/boxscores")


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    from firstpitch.operators.audits import late_corrections as corrections

    return corrections(stored_games(spark, folder), backfill(spark, folder))


def pending_backlog(spark: SparkSession, folder: str, as_of=RUN_DATE) -> DataFrame:
    from firstpitch.operators.audits import pending_backlog as backlog

    return backlog(stored_games(spark, folder), accepted(spark, folder), as_of)


def unfetched_games(spark: SparkSession, folder: str) -> DataFrame:
    from firstpitch.operators.audits import unfetched_games as unfetched

    return unfetched(listings(spark, folder), accepted(spark, folder))


def refetch_urls(spark: SparkSession, folder: str, as_of=RUN_DATE) -> DataFrame:
    from firstpitch.operators.audits import refetch_urls as urls

    return urls(pending_backlog(spark, folder, as_of), unfetched_games(spark, folder))


def refresh_window(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    from firstpitch.operators.audits import refresh_window as window

    pages = TB.read_table(spark, folder, "scoreboard_pages")
    return window(pages.select("page_id", "league", "game_date", "fetched_at"), listings(spark, folder), run_date)


def approx_distinct_games_by_date(spark: SparkSession, folder: str) -> DataFrame:
    from firstpitch.operators.sketches import approx_distinct_games_by_date as approx

    return approx(listings(spark, folder))


def approx_probability_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from firstpitch.operators.sketches import approx_quantiles

    return approx_quantiles(predict_games(spark, folder), "predicted_nrfi_probability")


def upsert_boxscores(spark: SparkSession, folder: str, game_table: str | None = None) -> DataFrame:
    """Merge the latest parsed fetch of every landed game into the game table at
    ``game_table``, rewriting only the date partitions it touches. Without one,
    or where there is none yet, the stored games are written there first."""
    from firstpitch.plans.refresh import read_game_table, upsert_game_table, write_game_table, write_quarantine, write_report

    out = run_folder(spark, "upsert_boxscores")
    table = game_table or f"{out}/boxscores"
    if not finished(spark, table):
        write_game_table(starting_games(spark, folder), table)
    write_quarantine(boxscore_rejects(spark, folder), f"{out}/quarantine/boxscore_pages")
    report = upsert_game_table(spark, table, backfill(spark, folder), f"{out}/staging")
    write_report(spark, f"{out}/report", rows_written=report.rows_written, touched_dates=report.touched_dates)
    return read_game_table(spark, table)


def daily_refresh(spark: SparkSession, folder: str, run_date=RUN_DATE, game_table: str | None = None) -> DataFrame:
    """The daily run: parse the window's scoreboard fetches, upsert the
    window's landed pages, rewrite predictions and results, and fail unless
    every output is present and non-empty. ``game_table`` names the game table
    that earlier runs keep, to refresh it in place; without it the run starts
    a table of its own from the stored games."""
    from firstpitch.plans.refresh import run_daily_refresh

    from firstpitch.operators.audits import window_dates
    from firstpitch.sources.boxscore_html import accepted_pages, parse_pages

    out = run_folder(spark, "daily_refresh")
    start, end = window_dates(run_date)
    cutoff = run_date + _dt.timedelta(days=1)
    window_pages = TB.read_pages(spark, folder).filter(
        (F.col("game_date") >= F.lit(start)) & (F.col("game_date") <= F.lit(end)) & (F.col("fetched_at") < F.lit(cutoff))
    )
    parsed = parse_pages(window_pages)
    parsed.write.parquet(f"{out}/parsed_pages")
    parsed = spark.read.parquet(f"{out}/parsed_pages")
    rejects = parsed.filter(F.col("n_team_names") < 2).select(
        "page_id", "game_id", "game_date", "fetched_at", F.lit("team_names").alias("reason"), "n_team_names"
    ).dropDuplicates(["page_id"])
    return run_daily_refresh(
        spark,
        out,
        start_games=starting_games(spark, folder),
        accepted=accepted_pages(parsed),
        rejects=rejects,
        scoreboard=TB.read_table(spark, folder, "scoreboard_pages"),
        snapshot=snapshot(spark, folder),
        run_date=run_date,
        game_table=game_table,
    )


def replay_daily_refresh(
    spark: SparkSession, folder: str, first_run=RUN_DATE, last_run=LAST_RUN_DATE, out: str | None = None
) -> DataFrame:
    """Replay the daily run for every run date in order, each building on the last.
    ``out`` names the run's folder, which keeps every day's batch and table: a
    replay that was stopped goes on there after its last finished days."""
    from firstpitch.plans.refresh import BATCHES, daily_batches, read_game_table, replay, write_game_table

    out = out or run_folder(spark, "replay_daily_refresh")
    quarantine, batches, start = f"{out}/quarantine/boxscore_pages", f"{out}/batches", f"{out}/start"
    if not finished(spark, quarantine):
        boxscore_rejects(spark, folder).write.mode("overwrite").parquet(quarantine)
    if not finished(spark, batches):
        days = daily_batches(accepted(spark, folder), first_run, last_run)
        days.write.mode("overwrite").partitionBy("run_date").parquet(batches)
    if not finished(spark, start):
        write_game_table(starting_games(spark, folder), start)
    merged = spark.read.schema(BATCHES).parquet(batches)
    return replay(read_game_table(spark, start), merged, first_run, last_run, f"{out}/days")


def export_boxscores_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The merged game table in the original wide text layout; also written
    as one CSV file with the original header names."""
    from firstpitch.sources.sinks import write_wide_csv

    wide = G.export_wide(upsert_boxscores(spark, folder))
    write_wide_csv(wide, f"{run_folder(spark, 'export_boxscores_wide')}/boxscores_csv")
    return wide


def table_health(spark: SparkSession, folder: str) -> DataFrame:
    """Write the run's three outputs (merged games, matchup predictions,
    settled results) and check each exists and is not empty."""
    from firstpitch.operators import rates as rates_ops
    from firstpitch.plans.refresh import output_health

    out = run_folder(spark, "table_health")
    games = upsert_boxscores(spark, folder)
    preds = rates_ops.predict_matchups(games, snapshot(spark, folder))
    preds.write.parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    RS.settle(preds, games).write.parquet(f"{out}/results")
    games.write.parquet(f"{out}/boxscores")
    return output_health(
        spark, {"boxscores": f"{out}/boxscores", "predictions": f"{out}/predictions", "results": f"{out}/results"}
    )


# ---------------------------------------------------------------- starters


def normalize_starters(spark: SparkSession, folder: str) -> DataFrame:
    """Landed starter grids -> one row per projected start; also writes the
    starters table."""
    from firstpitch.sources.starter_grid import normalize_starters as normalize

    starters = normalize(TB.read_table(spark, folder, "starter_grids"))
    path = f"{run_folder(spark, 'normalize_starters')}/starters"
    starters.write.parquet(path)
    return spark.read.parquet(path)


def starter_grid_blocks(spark: SparkSession, folder: str) -> DataFrame:
    from firstpitch.sources.starter_grid import starter_grid_blocks as blocks

    return blocks(TB.read_table(spark, folder, "starter_grids"))


def starter_grid_rejects(spark: SparkSession, folder: str) -> DataFrame:
    from firstpitch.sources.starter_grid import starter_grid_rejects as rejects

    return rejects(TB.read_table(spark, folder, "starter_grids"))


def named_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Projected starts under their teams' full names."""
    from firstpitch.operators.starters import named_starts as named

    return named(TB.read_table(spark, folder, "starter_grids"), TB.read_table(spark, folder, "team_codes"))


def starter_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Who is projected to pitch each side of every predicted first inning."""
    from firstpitch.operators.starters import starter_matchups as matched

    return matched(matchup_predictions(spark, folder), named_starts(spark, folder))


def starter_first_innings(spark: SparkSession, folder: str) -> DataFrame:
    """How the real first innings of each projected starter went."""
    from firstpitch.operators.starters import starter_first_innings as rated

    return rated(stored_games(spark, folder), named_starts(spark, folder))
