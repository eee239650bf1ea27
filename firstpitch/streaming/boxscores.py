"""Apply boxscore pages as they land: pending games turn final, replaced by
game id, with team rates and settled results kept current.

Each micro-batch (``foreachBatch``):

1. parses its pages once (rejects go to a quarantine folder of the batch);
2. keeps the latest accepted page per game in the batch;
3. merges those rows into the touched date partitions of the game table: a
   game keeps the row of its latest page by (fetched_at, page_id), so late
   or repeated pages never win and batch boundaries do not matter;
4. records the team count changes of the replaced rows (written before the
   table changes, so a re-run batch finds them and never counts twice);
5. rewrites the touched partitions of the game and results tables and the
   team leaderboard from base counts plus the changes since. Every ``FOLD``
   batches the changes are folded into new base counts, so a batch reads a
   bounded number of them, however long the stream runs.

The game table starts as the stored game table. A game's date is taken to
be fixed, so its rows stay in one date partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firstpitch.functions.columns import pct
from firstpitch.operators import games as G
from firstpitch.operators import rates as RT
from firstpitch.operators import results as RS
from firstpitch.session import finished
from firstpitch.sources.boxscore_html import accepted_pages, parse_pages
from firstpitch.sources.tables import BOXSCORE_PAGES, GAME_COLUMNS, GAMES, cluster_by_date, on_dates_of, spread
from firstpitch.streaming.sources import landed_stream, run_available
from firstpitch.streaming.tables import overwrite_partitions, stage

FOLD = 32
_OLDEST = "1900-01-01 00:00:00"
SOURCE_COLUMNS = ["src_fetched_at", "src_page_id"]
STREAMED_GAMES = T.StructType(
    [*GAMES.fields, T.StructField("src_fetched_at", T.TimestampNTZType()), T.StructField("src_page_id", T.LongType())]
)


def _team_counts(games: DataFrame, sign: int = 1) -> DataFrame:
    """Per team: games, games with no run scored, games with none allowed."""
    log = G.team_game_log(games)
    return log.groupBy("team").agg(
        (F.count(F.lit(1)) * sign).alias("games"),
        (F.count_if(F.col("scored") == 0) * sign).alias("bat0"),
        (F.count_if(F.col("allowed") == 0) * sign).alias("pit0"),
    )


def _board(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("team").agg(F.sum("games").alias("g"), F.sum("bat0").alias("b"), F.sum("pit0").alias("p"))
    stats = totals.filter(F.col("g") > 0).select(
        "team", pct("b", "g").alias("batting_nrfi_pct"), pct("p", "g").alias("pitching_nrfi_pct")
    )
    return RT.leaderboard(stats)


def _src_key(fetched: Column, page: Column) -> Column:
    return F.struct(F.coalesce(fetched, F.lit(_OLDEST).cast("timestamp_ntz")).alias("t"), F.coalesce(page, F.lit(-1).cast("long")).alias("p"))


class RefreshStream:
    """The boxscore refresh stream and the tables it maintains under ``out``."""

    def __init__(self, spark: SparkSession, out: str, start_games: DataFrame, snapshot: DataFrame):
        self.spark = spark
        self.out = out
        self.table = f"{out}/boxscores"
        self.results = f"{out}/results"
        self.deltas = f"{out}/team_deltas"
        self.base = f"{out}/team_base"
        self.board = f"{out}/leaderboard"
        self.snapshot_path = f"{out}/team_snapshot"
        # Each table is built unless it was finished, so a start that was stopped goes on.
        if not finished(spark, self.table):
            start = start_games.select(*GAME_COLUMNS).withColumn("src_fetched_at", F.lit(None).cast("timestamp_ntz"))
            start = start.withColumn("src_page_id", F.lit(None).cast("long"))
            cluster_by_date(start).write.mode("overwrite").partitionBy("game_date").parquet(self.table)
        if not finished(spark, self.snapshot_path):
            snapshot.write.mode("overwrite").parquet(self.snapshot_path)
        if not finished(spark, self.results):
            cluster_by_date(self._result_rows(self.games())).write.mode("overwrite").partitionBy("game_date").parquet(self.results)
        if not finished(spark, f"{self.base}/0"):
            _team_counts(self.games()).write.mode("overwrite").parquet(f"{self.base}/0")
        if not finished(spark, self.board):
            _board(spark.read.parquet(f"{self.base}/0")).write.mode("overwrite").parquet(self.board)

    def games(self, with_source: bool = False) -> DataFrame:
        df = self.spark.read.schema(STREAMED_GAMES).parquet(self.table)
        return df.select(*GAME_COLUMNS, *(SOURCE_COLUMNS if with_source else []))

    def settled(self) -> DataFrame:
        from firstpitch.operators.results import RESULT_COLUMNS

        schema = self._result_rows(self.games()).schema  # there may be no result yet
        return self.spark.read.schema(schema).parquet(self.results).filter("settled").select(*RESULT_COLUMNS)

    def _result_rows(self, games: DataFrame) -> DataFrame:
        """The games' settled results, plus one row per date that is not one: a
        date whose last result was withdrawn still has a row to overwrite it with."""
        preds = RT.predict_matchups(games, self.spark.read.parquet(self.snapshot_path))
        dates = games.select("game_date").distinct().withColumn("settled", F.lit(False))
        return RS.settle(preds, games).withColumn("settled", F.lit(True)).unionByName(dates, allowMissingColumns=True)

    def leaderboard(self) -> DataFrame:
        return self.spark.read.parquet(self.board)

    def _counts(self, batch_id: int) -> DataFrame:
        """Team counts after a batch, in parts to be summed: those before its run of
        ``FOLD`` batches, and the changes of each batch since."""
        run = batch_id // FOLD
        folded = run
        while not finished(self.spark, f"{self.base}/{folded}"):
            folded -= 1
        counts = self.spark.read.parquet(f"{self.base}/{folded}")
        for number in range(folded, run + 1):
            last = min((number + 1) * FOLD - 1, batch_id)
            changes = [f"{self.deltas}/batch_id={i}" for i in range(number * FOLD, last + 1)]
            changes = [path for path in changes if finished(self.spark, path)]  # a batch without games has none
            if changes:
                counts = counts.unionByName(self.spark.read.parquet(*changes))
            if number < run:
                path = f"{self.base}/{number + 1}"
                counts.groupBy("team").agg(*[F.sum(c).alias(c) for c in ("games", "bat0", "pit0")]).write.mode("overwrite").parquet(path)
                counts = self.spark.read.parquet(path)
        return counts

    # -------------------------------------------------------------- batches

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        # Only the last batch can be run again, so two staging folders take turns.
        work = f"{self.out}/staging/{batch_id % 2}"
        parsed = stage(parse_pages(spread(batch, "page_id")), f"{work}/parsed")
        parsed.filter(F.col("n_team_names") < 2).select(
            "page_id", "game_id", "game_date", "fetched_at", F.lit("team_names").alias("reason"), "n_team_names"
        ).write.mode("overwrite").parquet(f"{self.out}/quarantine/batch={batch_id}")

        latest = G.page_game_rows(G.latest_pages(accepted_pages(parsed)))
        incoming = latest.select(
            *GAME_COLUMNS, F.col("fetched_at").alias("src_fetched_at"), F.col("page_id").alias("src_page_id")
        )
        delta_path = f"{self.deltas}/batch_id={batch_id}"
        if not finished(spark, delta_path):
            incoming = stage(incoming, f"{work}/incoming")
            if incoming.limit(1).count() == 0:
                return
            current = on_dates_of(self.games(with_source=True), incoming)
            cols = [c for c in incoming.columns if c != "game_id"]
            merged = (
                current.unionByName(incoming)
                .groupBy("game_id")
                .agg(F.max_by(F.struct(*cols), _src_key(F.col("src_fetched_at"), F.col("src_page_id"))).alias("r"))
                .select("game_id", "r.*")
                .select(*GAME_COLUMNS, *SOURCE_COLUMNS)
            )
            merged = stage(merged, f"{work}/merged", partition="game_date")
            old = current.alias("o")
            new = merged.alias("n")
            changed = new.join(old, F.col("n.game_id") == F.col("o.game_id"), "left").filter(
                ~F.col("n.src_page_id").eqNullSafe(F.col("o.src_page_id"))
                | ~F.col("n.src_fetched_at").eqNullSafe(F.col("o.src_fetched_at"))
            )
            added = _team_counts(changed.select("n.*"))
            removed = _team_counts(changed.filter(F.col("o.game_id").isNotNull()).select("o.*"), sign=-1)
            added.unionByName(removed).write.mode("overwrite").parquet(delta_path)
        merged = spark.read.parquet(f"{work}/merged").select(*GAME_COLUMNS, *SOURCE_COLUMNS)
        overwrite_partitions(merged, self.table, "game_date")

        games = merged.select(*GAME_COLUMNS)
        results = stage(self._result_rows(games), f"{work}/results", partition="game_date")
        overwrite_partitions(results, self.results, "game_date")

        _board(self._counts(batch_id)).write.mode("overwrite").parquet(self.board)

    def run(self, pages_location: str, checkpoint: str, max_files: int | None = None):
        """Process every landed page file not yet applied, then stop."""
        stream = landed_stream(self.spark, pages_location, BOXSCORE_PAGES, max_files)
        return run_available(stream.writeStream.foreachBatch(self.apply_batch), checkpoint)
