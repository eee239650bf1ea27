"""The typed game table: reading the stored table, rebuilding it from landed
pages, and merging new pages into it.

A typed game row holds innings as two 9-element integer arrays and a status
of 'final', 'pending' or 'missing'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstpitch.functions.columns import inning_value
from firstpitch.sources.tables import GAME_COLUMNS, INNINGS, KEY


def _yrfi(status: Column, a1: Column, h1: Column) -> Column:
    return F.when(status == F.lit("final"), (a1 + h1 > 0).cast("int"))


def read_stored_boxscores(box: DataFrame) -> DataFrame:
    """Stored wide rows -> typed game rows. 'Pending' in either first inning
    makes the game pending; an unreadable first inning makes it missing. The
    stored YRFI flag is recomputed."""
    # One expression reads all innings of a side: a copy for each is too much code to compile.
    away = F.transform(F.array(*[f"away_{i}th" for i in INNINGS]), inning_value)
    home = F.transform(F.array(*[f"home_{i}th" for i in INNINGS]), inning_value)
    pending = F.coalesce(
        (F.col("away_1th") == F.lit("Pending")) | (F.col("home_1th") == F.lit("Pending")), F.lit(False)
    )
    typed = box.select(
        "game_id",
        "game_date",
        "away_team",
        "home_team",
        "away_record",
        "home_record",
        "away_score",
        "home_score",
        away.alias("away_innings"),
        home.alias("home_innings"),
        pending.alias("_pending"),
    )
    a1, h1 = F.col("away_innings")[0], F.col("home_innings")[0]
    status = (
        F.when(F.col("_pending"), F.lit("pending"))
        .when(a1.isNull() | h1.isNull(), F.lit("missing"))
        .otherwise(F.lit("final"))
    )
    return typed.withColumn("status", status).withColumn("yrfi", _yrfi(F.col("status"), a1, h1)).select(
        *GAME_COLUMNS
    )


def _order_key() -> Column:
    return F.struct(F.col("fetched_at"), F.col("page_id"))


def latest_pages(accepted: DataFrame) -> DataFrame:
    """The accepted page with the greatest (fetched_at, page_id) per game_id.

    A grouped max_by: each map task first reduces its own rows per game, so a
    game that was fetched all season (a third of all rows, say) does not
    funnel its rows into one task, and copies or landing order do not matter.
    """
    cols = [c for c in accepted.columns if c != "game_id"]
    return (
        accepted.groupBy("game_id")
        .agg(F.max_by(F.struct(*cols), _order_key()).alias("p"))
        .select("game_id", "p.*")
    )


def page_game_rows(latest: DataFrame) -> DataFrame:
    """Parsed page rows -> typed game rows (keeps fetched_at and page_id)."""
    a1, h1 = F.col("away_innings")[0], F.col("home_innings")[0]
    status = (
        F.when(F.col("innings_state") == F.lit("missing"), F.lit("missing"))
        .when((F.col("innings_state") == F.lit("pending")) | a1.isNull() | h1.isNull(), F.lit("pending"))
        .otherwise(F.lit("final"))
    )
    return latest.withColumn("status", status).withColumn("yrfi", _yrfi(F.col("status"), a1, h1))


def backfill_boxscores(accepted: DataFrame) -> DataFrame:
    """One typed game row per game_id with an accepted page: its latest page."""
    return page_game_rows(latest_pages(accepted)).select(*GAME_COLUMNS)


def upsert_by_key(old: DataFrame, new: DataFrame) -> DataFrame:
    """All new rows, plus each old row whose (game_date, away_team, home_team)
    matches no new row. Every old row of a matched key goes, doubleheaders too."""
    keys = new.select(*KEY).distinct()
    kept = old.join(keys, on=KEY, how="left_anti")
    return kept.select(*GAME_COLUMNS).unionByName(new.select(*GAME_COLUMNS))


def team_game_log(games: DataFrame) -> DataFrame:
    """Two rows per game, one per side, from a single scan (inline of a
    two-element array rather than a union of two scans)."""
    a1, h1 = F.col("away_innings")[0], F.col("home_innings")[0]

    def side(name: str, team: str, opp: str, runs: Column, allowed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("side"),
            F.col(team).alias("team"),
            F.col(opp).alias("opponent"),
            runs.alias("runs_1st"),
            allowed.alias("allowed_1st"),
        )

    log = games.select(
        "game_id",
        "game_date",
        "status",
        F.inline(
            F.array(
                side("away", "away_team", "home_team", a1, h1),
                side("home", "home_team", "away_team", h1, a1),
            )
        ),
    )
    return log.select(
        "game_id",
        "side",
        "game_date",
        "team",
        "opponent",
        "runs_1st",
        "allowed_1st",
        (F.coalesce(F.col("runs_1st"), F.lit(0)) > 0).cast("int").alias("scored"),
        (F.coalesce(F.col("allowed_1st"), F.lit(0)) > 0).cast("int").alias("allowed"),
        "status",
    )


def doubleheaders(games: DataFrame) -> DataFrame:
    return (
        games.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("games"), F.array_sort(F.collect_list("game_id")).alias("game_ids"))
        .filter(F.col("games") >= 2)
    )


def export_wide(games: DataFrame) -> DataFrame:
    """The original wide text layout: one text column per side and inning."""

    def inning_text(side: str, i: int) -> Column:
        v = F.col(f"{side}_innings")[i - 1]
        return (
            F.when(v.isNotNull(), v.cast("string"))
            .when(F.col("status") == F.lit("missing"), F.lit(None).cast("string"))
            .otherwise(F.lit("Pending"))
            .alias(f"{side}_{i}th")
        )

    def score_text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)

    from firstpitch.operators.ordering import with_positions

    order = [F.col("game_date").asc(), F.col("home_team").asc(), F.col("game_id").asc()]
    numbered = with_positions(games, order, position="position")
    return numbered.select(
        F.col("position").cast("int").alias("position"),
        "game_id",
        F.date_format("game_date", "yyyy-MM-dd").alias("game_date"),
        "away_team",
        "away_record",
        score_text("away_score"),
        "home_team",
        "home_record",
        score_text("home_score"),
        *[inning_text("away", i) for i in INNINGS],
        *[inning_text("home", i) for i in INNINGS],
        F.when(F.col("yrfi") == 1, F.lit("1.0")).when(F.col("yrfi") == 0, F.lit("0.0")).alias("yrfi"),
    )
