"""Dashboard reports over the scored table: picks of a day, records, records
by confidence label, pick rates and the cumulative win-rate curve.

The report date is a scalar subquery (``DataFrame.scalar()``), so each report
is one lazy plan: no value is collected to the driver and no cross join is
made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstpitch.functions.columns import HIT, LABELS, PENDING, label_order, pct, record_text, round2
from firstpitch.operators.ordering import trailing_mean, with_positions

GOOD_PCT = 60.0
TARGET_PCT = 55.0
BEST_BET_CUT = 70.0
SMOOTH_GAMES = 7


def report_date(results: DataFrame) -> Column:
    """The greatest settled game date, as a scalar subquery column."""
    return results.agg(F.max("game_date")).scalar()


def on_date(scored: DataFrame, day: Column) -> DataFrame:
    return scored.filter(F.col("game_date") == day)


def through_date(scored: DataFrame, day: Column) -> DataFrame:
    return scored.filter(F.col("game_date") <= day)


def high_tiers(scored: DataFrame) -> DataFrame:
    """Games of fireball tiers 3 to 5."""
    return scored.filter(F.col("tier").isin(3, 4, 5))


PICK_COLUMNS = [
    "game_id",
    "away_team",
    "home_team",
    "fireball_rating",
    "model_prediction_result",
    "confidence_label",
]


def picks(scored: DataFrame, day: Column, with_results: bool = False) -> DataFrame:
    """One day's picks, strongest label first."""
    rows = on_date(scored, day)
    cols = [*PICK_COLUMNS, label_order(F.col("confidence_label")).alias("label_order")]
    if with_results:
        cols += ["actual_1st_inning_runs", "prediction_result"]
    return rows.select(*cols)


def best_bets(scored: DataFrame, day: Column, cut: float = BEST_BET_CUT) -> DataFrame:
    return (
        on_date(scored, day)
        .filter(F.col("predicted_nrfi_probability") >= cut)
        .select(*PICK_COLUMNS, label_order(F.col("confidence_label")).alias("label_order"), "predicted_nrfi_probability")
    )


def _record(rows: DataFrame) -> DataFrame:
    agg = rows.agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("prediction_result") == F.lit(HIT)).alias("wins")
    )
    out = agg.select(
        "games",
        "wins",
        (F.col("games") - F.col("wins")).alias("losses"),
        F.coalesce(pct("wins", "games"), F.lit(0.0)).alias("win_pct"),
    )
    return out.withColumn("record_text", record_text(F.col("wins"), F.col("losses"), F.col("win_pct")))


def daily_record(scored: DataFrame, day: Column) -> DataFrame:
    """Always one row; zeros when the day has no games."""
    return _record(on_date(scored, day))


def cumulative_record(scored: DataFrame, day: Column, settled_only: bool = False) -> DataFrame:
    """Through the day; no row when there are no games. By default unplayed
    games count as losses; ``settled_only`` leaves them out."""
    rows = through_date(scored, day)
    if settled_only:
        rows = rows.filter(F.col("prediction_result") != F.lit(PENDING))
    return _record(rows).filter(F.col("games") > 0)


def _by_label(rows: DataFrame) -> DataFrame:
    return rows.groupBy("confidence_label").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction_result") == F.lit(HIT)).alias("wins"),
        F.sum("model_correct").cast("long").alias("model_hits"),
    )


def _label_rates(df: DataFrame) -> DataFrame:
    return df.select(
        "confidence_label",
        label_order(F.col("confidence_label")).alias("label_order"),
        "total",
        "wins",
        "model_hits",
        round2(pct("wins", "total")).alias("real_win_pct"),
        round2(pct("model_hits", "total")).alias("model_hit_pct"),
    )


def daily_by_confidence(scored: DataFrame, day: Column) -> DataFrame:
    """All four labels, empty ones with zero counts and NULL percentages; the
    per-label aggregate has at most four rows and is broadcast."""
    spark = scored.sparkSession
    labels = spark.createDataFrame([(x,) for x in LABELS], "confidence_label string")
    agg = _by_label(on_date(scored, day))
    joined = labels.join(F.broadcast(agg), "confidence_label", "left").select(
        "confidence_label",
        F.coalesce(F.col("total"), F.lit(0)).alias("total"),
        F.coalesce(F.col("wins"), F.lit(0)).alias("wins"),
        F.coalesce(F.col("model_hits"), F.lit(0)).alias("model_hits"),
    )
    return _label_rates(joined)


def cumulative_by_confidence(scored: DataFrame, day: Column) -> DataFrame:
    """Labels that occur through the day."""
    return _label_rates(_by_label(through_date(scored, day)))


def _pick_rate(rows: DataFrame) -> DataFrame:
    settled = rows.filter(F.col("prediction_result") != F.lit(PENDING))
    agg = settled.agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("model_prediction_result") == F.lit(HIT)).alias("picks"),
    )
    return agg.filter(F.col("games") > 0).select(
        "games", "picks", (F.col("games") - F.col("picks")).alias("misses"), pct("picks", "games").alias("pick_rate_pct")
    )


def daily_pick_rate(scored: DataFrame, day: Column) -> DataFrame:
    """Share of the day's settled games the pick calls scoreless (never
    compared with the outcome)."""
    return _pick_rate(on_date(scored, day))


def cumulative_pick_rate(scored: DataFrame, day: Column) -> DataFrame:
    return _pick_rate(through_date(scored, day))


def pick_rate_report(scored: DataFrame, day: Column) -> DataFrame:
    daily = daily_pick_rate(scored, day).select(F.lit("daily").alias("scope"), "*")
    cumulative = cumulative_pick_rate(scored, day).select(F.lit("cumulative").alias("scope"), "*")
    return daily.unionByName(cumulative)


def win_curve(scored: DataFrame, day: Column, smooth: int = SMOOTH_GAMES) -> DataFrame:
    """Cumulative win rate after each call through the day, in order of date,
    game id (NULLs last), home and away team, with a trailing mean over the
    last ``smooth`` calls. Built from range-partitioned positions and block
    windows, so no task ever holds the whole season."""
    rows = through_date(scored, day).select(
        "game_date",
        "game_id",
        "away_team",
        "home_team",
        (F.col("prediction_result") == F.lit(HIT)).cast("long").alias("_hit"),
    )
    order = [
        F.col("game_date").asc(),
        F.col("game_id").asc_nulls_last(),
        F.col("home_team").asc(),
        F.col("away_team").asc(),
    ]
    positioned = with_positions(rows, order, position="rolling_games", running={"rolling_wins": "_hit"})
    with_pct = positioned.withColumn(
        "rolling_win_pct", F.col("rolling_wins").cast("double") / F.col("rolling_games").cast("double") * 100.0
    )
    smoothed = trailing_mean(with_pct, "rolling_games", "rolling_win_pct", "smoothed_win_pct", smooth)
    return smoothed.select(
        "rolling_games",
        "game_date",
        "game_id",
        "away_team",
        "home_team",
        F.col("rolling_wins").cast("long").alias("rolling_wins"),
        "rolling_win_pct",
        "smoothed_win_pct",
    )


def curve_status(scored: DataFrame, day: Column, good: float = GOOD_PCT, target: float = TARGET_PCT) -> DataFrame:
    """The curve's final value, green from ``good`` percent, beside the target.
    The final point equals the cumulative record, so it is one aggregate."""
    rec = cumulative_record(scored, day)
    return rec.select(
        F.col("games").alias("games"),
        F.col("win_pct").alias("final_win_pct"),
        F.when(F.col("win_pct") >= good, F.lit("green")).otherwise(F.lit("red")).alias("color"),
        F.lit(float(target)).alias("target_pct"),
    )


def available_dates(predictions: DataFrame) -> DataFrame:
    return predictions.agg(
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.count_distinct("game_date").alias("dates"),
    )


def report_history(scored: DataFrame) -> DataFrame:
    """The records by confidence label ('All' for all together) of every calendar
    day from the first to the last game, of the day and up to it, for all tiers and
    for the high ones.

    The games are counted once, by day, label and filter; what remains is at most ten
    rows a day, so the running totals cost no more than the calendar is long."""
    high = F.coalesce(F.col("tier").isin(3, 4, 5), F.lit(False))
    both = F.when(high, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    rows = scored.select(
        "game_date",
        F.explode(both).alias("high_only"),
        "confidence_label",
        (F.col("prediction_result") == F.lit(HIT)).cast("long").alias("won"),
        F.col("model_correct").cast("long").alias("hit"),
    )
    names = F.array(F.col("confidence_label"), F.lit("All"))
    sums = [F.sum(n).alias(n) for n in ("total", "wins", "model_hits")]
    per_label = rows.groupBy("game_date", "high_only", "confidence_label").agg(
        F.count(F.lit(1)).alias("total"), F.sum("won").alias("wins"), F.sum("hit").alias("model_hits")
    )
    per_day = per_label.withColumn("confidence_label", F.explode(names)).groupBy("game_date", "high_only", "confidence_label").agg(*sums)

    span = scored.agg(F.min("game_date").alias("first"), F.max("game_date").alias("last")).filter("first is not null")
    calendar = (
        span.select(F.explode(F.sequence("first", "last")).alias("game_date"))
        .withColumn("high_only", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("confidence_label", F.explode(F.array(*[F.lit(x) for x in [*LABELS, "All"]])))
    )
    counts = ["total", "wins", "model_hits"]
    grid = calendar.join(per_day, ["game_date", "high_only", "confidence_label"], "left").fillna(0, counts)
    so_far = Window.partitionBy("high_only", "confidence_label").orderBy("game_date")

    def scope(name: str, value) -> Column:
        return F.struct(F.lit(name).alias("scope"), *[value(c).cast("long").alias(c) for c in counts])

    cumulative = scope("cumulative", lambda c: F.sum(c).over(so_far))
    label = F.col("confidence_label")
    rate = lambda n: F.coalesce(round2(pct(n, "total")), F.when(label == "All", F.lit(0.0)))
    return (
        grid.withColumn("scopes", F.array(scope("daily", F.col), cumulative))
        .select(F.col("game_date").alias("report_date"), "high_only", "confidence_label", F.inline("scopes"))
        .filter("scope = 'daily' or total > 0")
        .select("report_date", "high_only", "scope", "confidence_label", *counts, rate("wins").alias("real_win_pct"), rate("model_hits").alias("model_hit_pct"))
    )
