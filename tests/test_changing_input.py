"""Global positions at size, and inputs that change or have odd parts."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from firstpitch.functions.columns import record_text
from firstpitch.operators.ordering import with_positions
from firstpitch.plans.store import stored
from firstpitch.streaming.tables import stage


def test_every_position_occurs_once(spark):
    rows = spark.range(300_000, numPartitions=7).select(F.xxhash64("id").alias("k"), F.col("id").alias("other"))
    placed = with_positions(rows, [F.col("k")], running={"total": "other"})
    found = placed.agg(F.count_distinct("position"), F.min("position"), F.max("position"), F.max("total")).first()
    assert tuple(found) == (300_000, 1, 300_000, 299_999 * 150_000)


def test_stored_result_follows_its_input(spark, small_dir, tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    shutil.copyfile(f"{small_dir}/boxscores.parquet", folder / "boxscores.parquet")
    count = lambda: stored(spark, str(folder), "rows", lambda: spark.read.parquet(f"{folder}/boxscores.parquet").select(F.count("*").alias("n"))).first().n
    before = count()
    games = spark.read.parquet(f"{small_dir}/boxscores.parquet")
    games.limit(3).write.mode("overwrite").parquet(str(folder / "boxscores.parquet.new"))
    assert count() == before
    games.limit(3).toPandas().to_parquet(folder / "boxscores.parquet")
    assert count() == 3
    runs = []
    again = lambda: stored(spark, str(folder), "runs", lambda: runs.append(1) or spark.range(1), ("boxscores",))
    again()
    games.limit(1).write.parquet(str(folder / "boxscore_pages.parquet"))  # nothing it reads
    again()
    assert len(runs) == 1


def test_record_text_rounds_halves_to_even(spark):
    text = spark.range(1).select(record_text(F.lit(21), F.lit(11), F.lit(65.625))).first()[0]
    assert text == "21 Wins / 11 Losses (65.62% Win Rate)"


def test_empty_batch_can_be_staged(spark, tmp_path):
    empty = spark.createDataFrame([], "game_id long, game_date date")
    assert stage(empty, str(tmp_path / "batch"), "game_date").count() == 0
