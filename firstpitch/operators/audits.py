"""Audits of the landing data: duplicate deliveries, fetch histories, late
corrections, the pending backlog, games without a usable page, refetch lists
and the refresh window's scoreboard requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstpitch.sources.boxscore_html import PARSED_COLUMNS

BOXSCORE_URL = "https://scores.example.net/baseball/boxscore/_/gameId/"
SCOREBOARD_URL = "https://scores.example.net/apis/baseball/{league}/scoreboard?dates={yyyymmdd}"


def duplicate_pages(pages: DataFrame) -> DataFrame:
    """Page ids delivered more than once (only id columns are read)."""
    return (
        pages.groupBy("page_id")
        .agg(F.first("game_id").alias("game_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def page_fetch_history(parsed: DataFrame) -> DataFrame:
    """Per game: distinct fetches, accepted fetches, first and last fetch time
    and the number of distinct final results shown. ``parsed`` is every page
    row after parsing (rejects included); copies are removed on page_id first,
    so the per-game aggregate sees one row per fetch and combines map-side."""
    ok = (F.col("n_team_names") >= 2) & (F.col("innings_state") == F.lit("ok"))
    result = F.when(ok, F.struct("away_score", "home_score", "away_innings", "home_innings"))
    per_page = parsed.select(
        "page_id",
        "game_id",
        "fetched_at",
        (F.col("n_team_names") >= 2).alias("accepted"),
        result.alias("result"),
    ).dropDuplicates(["page_id"])
    return per_page.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("accepted").alias("accepted"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("result").alias("distinct_results"),
    )


def _first_inning(prefix: str) -> list[Column]:
    return [
        F.col(f"{prefix}.away_innings")[0].alias(f"{prefix}_away_1st"),
        F.col(f"{prefix}.home_innings")[0].alias(f"{prefix}_home_1st"),
    ]


def late_corrections(stored: DataFrame, backfill: DataFrame) -> DataFrame:
    """Final games whose latest landed page differs from the stored row."""
    s = stored.filter(F.col("status") == "final").alias("s")
    n = backfill.filter(F.col("status") == "final").alias("n")
    j = s.join(n, F.col("s.game_id") == F.col("n.game_id"), "inner")
    differs = ~(
        F.col("s.away_score").eqNullSafe(F.col("n.away_score"))
        & F.col("s.home_score").eqNullSafe(F.col("n.home_score"))
        & F.col("s.away_innings").eqNullSafe(F.col("n.away_innings"))
        & F.col("s.home_innings").eqNullSafe(F.col("n.home_innings"))
    )
    first_changed = ~(
        F.col("s.away_innings")[0].eqNullSafe(F.col("n.away_innings")[0])
        & F.col("s.home_innings")[0].eqNullSafe(F.col("n.home_innings")[0])
    )
    return j.filter(differs).select(
        F.col("s.game_id").alias("game_id"),
        F.col("s.game_date").alias("game_date"),
        F.col("s.away_innings")[0].alias("stored_away_1st"),
        F.col("s.home_innings")[0].alias("stored_home_1st"),
        F.col("n.away_innings")[0].alias("new_away_1st"),
        F.col("n.home_innings")[0].alias("new_home_1st"),
        F.col("s.away_score").alias("stored_away_score"),
        F.col("s.home_score").alias("stored_home_score"),
        F.col("n.away_score").alias("new_away_score"),
        F.col("n.home_score").alias("new_home_score"),
        first_changed.alias("first_inning_changed"),
    )


def final_page_games(accepted: DataFrame) -> DataFrame:
    """Distinct game ids with an accepted page showing a complete first inning."""
    ok = (
        (F.col("innings_state") == F.lit("ok"))
        & F.col("away_innings")[0].isNotNull()
        & F.col("home_innings")[0].isNotNull()
    )
    return accepted.filter(ok).select("game_id").distinct()


def pending_backlog(stored: DataFrame, accepted: DataFrame, as_of: dt.date) -> DataFrame:
    finals = final_page_games(accepted).withColumn("has_final_page", F.lit(True))
    pending = stored.filter((F.col("status") == "pending") & (F.col("game_date") < F.lit(as_of)))
    return pending.join(finals, "game_id", "left").select(
        "game_id",
        "game_date",
        "away_team",
        "home_team",
        F.datediff(F.lit(as_of), F.col("game_date")).cast("int").alias("days_overdue"),
        F.coalesce(F.col("has_final_page"), F.lit(False)).alias("has_final_page"),
    )


def announced_games(listings: DataFrame) -> DataFrame:
    """Per announced game id: first listed date, number of listings and the
    state of its latest listing (greatest fetched_at, then page_id)."""
    return listings.groupBy("game_id").agg(
        F.min("game_date").alias("first_listed_date"),
        F.count(F.lit(1)).alias("listings"),
        F.max_by("state", F.struct("fetched_at", "page_id")).alias("last_state"),
    )


def unfetched_games(listings: DataFrame, accepted: DataFrame) -> DataFrame:
    have = accepted.select("game_id").distinct()
    return announced_games(listings).join(have, "game_id", "left_anti")


def refetch_urls(backlog: DataFrame, unfetched: DataFrame) -> DataFrame:
    """Pending games without a final page, then announced games without a
    usable page; a game in both is listed once as 'pending'."""
    pending = backlog.filter(~F.col("has_final_page")).select("game_id", F.lit(1).alias("_rank"))
    missing = unfetched.select("game_id", F.lit(2).alias("_rank"))
    both = pending.unionByName(missing).groupBy("game_id").agg(F.min("_rank").alias("_rank"))
    return both.select(
        "game_id",
        F.when(F.col("_rank") == 1, F.lit("pending")).otherwise(F.lit("unfetched")).alias("reason"),
        F.concat(F.lit(BOXSCORE_URL), F.col("game_id").cast("string")).alias("url"),
    )


def window_dates(run_date: dt.date, before: int = 1, after: int = 2) -> tuple[dt.date, dt.date]:
    """The refresh window of a run date: yesterday to the day after tomorrow."""
    return run_date - dt.timedelta(days=before), run_date + dt.timedelta(days=after)


def date_spine(start: Column, end: Column) -> Column:
    """Every date from start to end inclusive; none when start is after end
    (``sequence`` alone would count down)."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def refresh_window(pages: DataFrame, listings: DataFrame, run_date: dt.date) -> DataFrame:
    """Each league's scoreboard requests in the run date's window, with the
    number of fetches landed before the run date ended and the games they
    listed."""
    start, end = window_dates(run_date)
    cutoff = F.lit(run_date + dt.timedelta(days=1))
    in_window = (F.col("game_date") >= F.lit(start)) & (F.col("game_date") <= F.lit(end)) & (F.col("fetched_at") < cutoff)
    spine = (
        pages.select("league")
        .distinct()
        .select("league", F.explode(date_spine(F.lit(start), F.lit(end))).alias("game_date"))
    )
    fetches = pages.filter(in_window).groupBy("league", "game_date").agg(F.count(F.lit(1)).alias("fetches"))
    games = (
        listings.filter(in_window)
        .groupBy("league", "game_date")
        .agg(F.count_distinct("game_id").alias("games"))
    )
    url = F.concat(
        F.lit("https://scores.example.net/apis/baseball/"),
        F.lower("league"),
        F.lit("/scoreboard?dates="),
        F.date_format("game_date", "yyyyMMdd"),
    )
    return (
        spine.join(fetches, ["league", "game_date"], "left")
        .join(games, ["league", "game_date"], "left")
        .select(
            "league",
            "game_date",
            url.alias("url"),
            F.coalesce(F.col("fetches"), F.lit(0)).alias("fetches"),
            F.coalesce(F.col("games"), F.lit(0)).alias("games"),
        )
    )


__all__ = [
    "PARSED_COLUMNS",
    "duplicate_pages",
    "page_fetch_history",
    "late_corrections",
    "final_page_games",
    "pending_backlog",
    "announced_games",
    "unfetched_games",
    "refetch_urls",
    "window_dates",
    "date_spine",
    "refresh_window",
]
