"""Jobs over a whole season: the dashboard's reports for every date a user may
choose, and a first run that builds every table from landed pages alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstpitch.functions.columns import label_order
from firstpitch.operators import rates as RT
from firstpitch.operators import reports as RP
from firstpitch.operators import results as RS
from firstpitch.plans import jobs
from firstpitch.plans.refresh import output_health, read_game_table, upsert_game_table, write_game_table, write_report
from firstpitch.session import finished, run_folder, write_counted, written
from firstpitch.sources.tables import cluster_by_date, read_pages


def report_history(spark: SparkSession, folder: str, day: dt.date | None = None, out: str | None = None) -> DataFrame:
    """The daily and cumulative records of every report date, or of ``day`` alone, for
    all tiers and for the high ones.

    Into ``out`` go what the dashboard shows beside them, each for both filters: the
    dates' ``picks``, and the ``win_curve`` of all calls. The curve of an earlier
    date is its part up to that date."""
    out = out or run_folder(spark, "report_history")
    scored = jobs.scored_table(spark, folder)
    history = RP.report_history(scored)
    last = scored.agg(F.max("game_date")).scalar()
    if day is not None:
        history, last = history.filter(F.col("report_date") == F.lit(day)), F.lit(day)
    for high_only in (False, True):
        rows = RP.high_tiers(scored) if high_only else scored
        shown = rows if day is None else RP.on_date(rows, last)
        picks = shown.select("game_date", *RP.PICK_COLUMNS, label_order(F.col("confidence_label")).alias("label_order"))
        cluster_by_date(picks).sortWithinPartitions("game_date", "label_order").write.mode("overwrite").parquet(f"{out}/picks/high_only={str(high_only).lower()}")
        RP.win_curve(rows, last).write.mode("overwrite").parquet(f"{out}/win_curve/high_only={str(high_only).lower()}")
    return history


def first_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every table from the landed boxscore pages, without any stored one: games, team
    rates, predictions, results and training set; returns the settled games.

    A later run into the same ``out`` merges the pages landed by then into the game
    table and renews the others from it, so that the same pages change nothing."""
    out = out or run_folder(spark, "first_run")
    table = f"{out}/boxscores"
    rejected = write_counted(jobs.boxscore_rejects(spark, folder), f"{out}/quarantine/boxscore_pages")
    if finished(spark, table):
        upsert_game_table(spark, table, jobs.backfill(spark, folder), f"{out}/staging")
    else:
        write_game_table(jobs.backfill(spark, folder), table)
    games = read_game_table(spark, table)

    rows = {"boxscores": games.count(), "rejected_pages": rejected}
    paths = {"boxscores": table}

    def renewed(name: str, df: DataFrame) -> DataFrame:
        paths[name] = f"{out}/{name}"
        rows[name] = write_counted(df, paths[name])
        return spark.read.schema(df.schema).parquet(paths[name])

    snapshot = renewed("team_snapshot", RT.rated_teams(RT.team_stats(games)))
    predictions = renewed("predictions", RT.predict_matchups(games, snapshot))
    results = renewed("results", RS.settle(predictions, games))
    renewed("training", RS.training_set(results))
    write_report(spark, f"{out}/report", **rows)
    bad = output_health(spark, paths).filter("status != 'ok'").select("table_name", "status").collect()
    if bad:
        raise RuntimeError("first run: " + ", ".join(f"{r.table_name} is {r.status}" for r in bad))
    return results.select(
        "game_id",
        "game_date",
        "away_team",
        "home_team",
        "away_nrfi_batting_rate",
        "home_nrfi_pitching_rate",
        "predicted_nrfi_probability",
        "actual_1st_inning_runs",
        "prediction_result",
        (F.col("actual_1st_inning_runs") == 0).cast("int").alias("nrfi_hit"),
    )


def game_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The history of every game's row; also writes it. ``games_as_of`` restores the
    game table of any time from it."""
    from firstpitch.operators.pages import game_versions as versions

    return written(versions(jobs.parse_boxscore_pages(spark, folder)), "game_versions", "versions")


def pitcher_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Season records of all pitchers; also writes the pitcher table."""
    from firstpitch.operators.pages import pitcher_seasons as seasons
    from firstpitch.sources.pitching import pitching_lines

    lines = pitching_lines(read_pages(spark, folder))
    return written(seasons(jobs.accepted(spark, folder), lines), "pitcher_seasons", "pitchers")
