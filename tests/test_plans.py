"""Plans stay JVM-side and read only the columns they need."""

import pytest
from pyspark.sql import functions as F

from firstpitch.operators.rates import leaderboard
from firstpitch.plans import jobs
from firstpitch.sources.boxscore_html import parse_boxscore_pages, parse_pages
from firstpitch.sources.tables import read_table, spread


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["predict_games", "predict_games_as_of", "settled_results", "matchup_predictions", "scoreboard_games", "starter_grid_blocks"]
)
def test_no_python_evaluation(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_leaderboard_is_jvm_side(spark, small_dir):
    plan = _plan(leaderboard(jobs.team_stats(spark, small_dir)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_predictions_need_no_rank(spark, small_dir):
    assert "rangepartitioning" not in _plan(jobs.predict_games(spark, small_dir))
    assert "rangepartitioning" not in _plan(jobs.snapshot_drift(spark, small_dir))


def test_comments_are_stripped_once(spark, small_dir):
    parsed = parse_pages(read_table(spark, small_dir, "boxscore_pages"))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("<!--") == 1


def test_an_inning_is_looked_up_once(spark, small_dir):
    parsed = parse_pages(read_table(spark, small_dir, "boxscore_pages"))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("array_position") == 2  # one for each side


def test_stored_innings_are_read_by_one_expression_a_side(spark, small_dir):
    games = jobs.stored_games(spark, small_dir)
    assert games._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2


def test_parser_is_jvm_side(spark, small_dir):
    plan = _plan(parse_boxscore_pages(read_table(spark, small_dir, "boxscore_pages")))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_a_large_file_is_parsed_by_many_tasks(spark, tmp_path):
    for rows, path in ((25_000, f"{tmp_path}/large"), (500, f"{tmp_path}/small")):
        spark.range(0, rows, 1, 1).write.parquet(path)
        pages = spread(spark.read.parquet(path), "id")
        sizes = [r["count"] for r in pages.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == rows == pages.distinct().count() and max(sizes) <= 10_000
        assert len(sizes) == 1 or rows == 25_000


def test_duplicate_audit_never_reads_html(spark, small_dir):
    plan = jobs.duplicate_pages(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "html" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_window_filter_reaches_the_page_scan(spark, small_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    pages = read_table(spark, small_dir, "boxscore_pages").filter(F.col("game_date") >= F.lit(dt.date(2026, 8, 15)))
    plan = _plan(parse_boxscore_pages(pages))
    assert "PushedFilters: [IsNotNull(game_date), GreaterThanOrEqual(game_date" in plan
