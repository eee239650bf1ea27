"""Streaming jobs over the landed tables: each run reads the landing folder
as a stream until everything landed is applied, with its checkpoint and
tables in the folder ``out``. A later run with the same ``out`` continues where
the last one ended; without it a run starts anew in a folder of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstpitch.plans import jobs
from firstpitch.session import run_folder
from firstpitch.sources.tables import table_path


def _refresh(spark: SparkSession, folder: str, job: str, out: str | None):
    from firstpitch.streaming.boxscores import RefreshStream

    out = out or run_folder(spark, job)
    stream = RefreshStream(spark, out, jobs.stored_games(spark, folder), jobs.snapshot(spark, folder))
    stream.run(table_path(folder, "boxscore_pages"), f"{out}/checkpoint")
    return stream


def refresh_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _refresh(spark, folder, "refresh_stream", out).games()


def stream_team_rates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _refresh(spark, folder, "stream_team_rates", out).leaderboard()


def stream_settled_results(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _refresh(spark, folder, "stream_settled_results", out).settled()


def stream_scoreboard_games(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from firstpitch.streaming.scoreboards import ScoreboardStream

    out = out or run_folder(spark, "stream_scoreboard_games")
    stream = ScoreboardStream(spark, out)
    stream.run(table_path(folder, "scoreboard_pages"), f"{out}/checkpoint")
    return stream.games()


def stream_normalize_starters(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    from firstpitch.streaming.starters import run_starters_stream

    out = out or run_folder(spark, "stream_normalize_starters")
    return run_starters_stream(spark, table_path(folder, "starter_grids"), f"{out}/starters", f"{out}/checkpoint")
