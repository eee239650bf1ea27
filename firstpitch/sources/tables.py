"""Fixed-schema readers of the landed and stored tables.

Every table is read with an explicit schema and only the columns a job needs,
so the Parquet scan prunes columns and receives pushed-down filters. Fetch
times are UTC without zone and stay so: no result depends on the session's
time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INNINGS = range(1, 10)

BOXSCORE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

SCOREBOARD_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("league", T.StringType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("url", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

STARTER_GRIDS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("league", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

TEAM_SNAPSHOT = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("nrfi_batting_rate", T.DoubleType()),
        T.StructField("nrfi_pitching_rate", T.DoubleType()),
        T.StructField("nrfi_overall_probability", T.DoubleType()),
    ]
)

TEAM_CODES = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("team_code", T.StringType()),
    ]
)

BOXSCORES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("away_record", T.StringType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("home_record", T.StringType()),
        T.StructField("home_score", T.IntegerType()),
    ]
    + [T.StructField(f"away_{i}th", T.StringType()) for i in INNINGS]
    + [T.StructField(f"home_{i}th", T.StringType()) for i in INNINGS]
    + [T.StructField("yrfi", T.DoubleType())]
)

# The typed game row: one row per game with inning arrays and a status.
GAMES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_record", T.StringType()),
        T.StructField("home_record", T.StringType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("away_innings", T.ArrayType(T.IntegerType())),
        T.StructField("home_innings", T.ArrayType(T.IntegerType())),
        T.StructField("status", T.StringType()),
        T.StructField("yrfi", T.IntegerType()),
    ]
)
GAME_COLUMNS = [f.name for f in GAMES.fields]

KEY = ["game_date", "away_team", "home_team"]

#: Documents that one task parses where they were read; a page takes about a millisecond.
DOCUMENTS_PER_TASK = 10_000

SCHEMAS = {
    "boxscore_pages": BOXSCORE_PAGES,
    "scoreboard_pages": SCOREBOARD_PAGES,
    "starter_grids": STARTER_GRIDS,
    "team_snapshot": TEAM_SNAPSHOT,
    "team_codes": TEAM_CODES,
    "boxscores": BOXSCORES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Raw documents in tasks of a bounded size. A task reads whole row groups, so a
    landing table of one or few large files would else be parsed by as many tasks. If
    any would get more than ``DOCUMENTS_PER_TASK``, all are dealt anew by ``key``;
    ``spark.firstpitch.pagePartitions`` can set to how many tasks."""
    tasks = df.sparkSession.conf.get("spark.firstpitch.pagePartitions", None)
    if tasks:
        return df.repartition(int(tasks), key)
    sizes = df.groupBy(F.spark_partition_id()).count()  # from the files' footers
    most, total = sizes.agg(F.max("count"), F.sum("count")).first()
    if (most or 0) <= DOCUMENTS_PER_TASK:
        return df
    return df.repartition(max(total // DOCUMENTS_PER_TASK + 1, df.sparkSession.sparkContext.defaultParallelism), key)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed boxscore pages, spread for parsing (see ``spread``)."""
    return spread(read_table(spark, folder, "boxscore_pages"), "page_id")


def cluster_by_date(df: DataFrame) -> DataFrame:
    """Range-cluster rows on (game_date, game_id) before a write partitioned by
    date: each task writes a run of dates, and a large date is split over
    several tasks by game id."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, "game_date", "game_id")


def on_dates_of(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``table``, partitioned by date, on the dates of ``rows`` (no date
    counts as one). The dates, as many as the seasons' calendar has at most, are
    collected: only as literals do they keep the scan to their partitions."""
    days = [r.game_date for r in rows.select("game_date").distinct().collect()]
    on = F.col("game_date").isin([d for d in days if d is not None])
    return table.filter(on | F.col("game_date").isNull() if None in days else on)


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The stored team snapshot; NaN rates become NULL so they never sort above
    every number."""
    df = read_table(spark, folder, "team_snapshot")
    rate_cols = ["nrfi_batting_rate", "nrfi_pitching_rate", "nrfi_overall_probability"]
    return df.select(
        "team", *[F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) for c in rate_cols]
    )


def empty_games(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], GAMES)
