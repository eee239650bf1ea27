"""Read the pitching tables of landed boxscore pages: one line per pitcher.

Pitching tables are those whose first header cell is ``Pitchers``; the first belongs
to the away team, the second to the home team. Cells are found by header text. A row is
a line if its first link names a pitcher id and its innings pitched are a number such
as ``5`` or ``5.2`` (five innings and two outs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstpitch.functions.columns import digits_to_int, html_text, in_one_step
from firstpitch.sources.boxscore_html import HIDDEN

_LINK = r'(?s)<a\b[^>]*\bhref\s*=\s*"([^"]*)"[^>]*>(.*?)</a>'
_INNINGS = r"^([0-9]+)(?:\.([012]))?$"


def _all(text: Column, tag: str) -> Column:
    return F.regexp_extract_all(text, F.lit(rf"(?s)<{tag}\b[^>]*>(.*?)</{tag}>"), 1)


def pitching_lines(pages: DataFrame) -> DataFrame:
    """(page_id, side, line, pitcher_id, pitcher_name, outs, earned_runs) of every page,
    ``line`` counting from 0 for the pitcher who started. Pages are read before repeats
    are dropped, so that no HTML is shuffled."""
    first_head = lambda table: F.regexp_extract(table, r"(?s)<th\b(.*)", 1)
    tables = F.filter(_all(F.regexp_replace("html", HIDDEN, ""), "table"), lambda t: first_head(t).rlike(r"\A[^>]*>\s*(?:<[^>]*>\s*)*Pitchers\s*<"))
    sides = pages.select("page_id", F.posexplode(F.slice(tables, 1, 2)).alias("table", "html"))
    body = F.regexp_extract("html", r"(?s)<tbody\b[^>]*>(.*)</tbody>", 1)
    heads = F.transform(_all(F.col("html"), "th"), html_text)  # once a table, not once a row
    cut = sides.select("page_id", "table", heads.alias("heads"), F.posexplode(_all(body, "tr")).alias("row", "html"))
    cells = F.concat(F.array(F.regexp_extract("html", _LINK, 2)), _all(F.col("html"), "td"))
    read = cut.select("page_id", "table", "row", "heads", F.regexp_extract("html", _LINK, 1).alias("link"), F.transform(cells, html_text).alias("texts"))
    value = lambda head: F.get("texts", F.nullif(F.array_position("heads", head), F.lit(0)).cast("int"))
    innings = value("IP")
    lines = read.select(
        "page_id",
        "table",
        "row",
        in_one_step(
            F.regexp_extract("link", "/id/([0-9]+)", 1).try_cast("long").alias("pitcher_id"),
            F.get("texts", F.lit(0)).alias("pitcher_name"),
            (3 * F.regexp_extract(innings, _INNINGS, 1).try_cast("long") + F.coalesce(F.regexp_extract(innings, _INNINGS, 2).try_cast("long"), F.lit(0))).alias("outs"),
            F.when(value("ER").rlike("^[0-9]+$"), digits_to_int(value("ER"))).otherwise(0).cast("long").alias("earned_runs"),
        ),
    ).filter("pitcher_id is not null and outs is not null")
    found = F.array_sort(F.collect_set(F.struct("row", "pitcher_id", "pitcher_name", "outs", "earned_runs")))
    per_table = lines.groupBy("page_id", "table").agg(found.alias("lines"))
    side = F.when(F.col("table") == 0, F.lit("away")).otherwise(F.lit("home")).alias("side")
    return per_table.select("page_id", side, F.posexplode("lines").alias("line", "found")).select("page_id", "side", "line", "found.*").drop("row")
