"""Parse landed boxscore HTML pages into teams, records, scores and innings.

The page markup is read with JVM-side regular expressions (no Python per row):

* team names: ``h2.ScoreCell__TeamName`` (first away, second home);
* records: ``div.Gamestrip__Record``, text before the first comma;
* scores: digits of ``div.Gamestrip__Score``;
* linescore: the first ``table`` whose class is exactly
  ``Table Table--align-center``; innings 1..9 are found by header text.

Comments, scripts and styles are removed first so that markup inside them is
never matched. Pages with fewer than two team names are rejects.

Most of a page are the players' tables below the linescore. Where nothing that is
read stands there, only the part above goes through the regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstpitch.functions.columns import digits_to_int, html_text, in_one_step, strip_ws
from firstpitch.sources.tables import INNINGS

#: All kinds begin with "<", which is looked for first: other characters are passed over at once.
HIDDEN = r"(?s)(?=<)(?:<!--.*?-->|<script\b[^>]*>.*?</script>|<style\b[^>]*>.*?</style>)"

#: The beginning of something hidden that does not end.
_UNCLOSED = r"(?s)<(?:!--(?!.*-->)|script\b(?!.*</script>)|style\b(?!.*</style>))"


def _class_elements(tag: str, cls: str) -> str:
    """Inner HTML of each <tag> whose class list contains cls."""
    return (
        rf'(?s)<{tag}\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?{cls}(?:\s[^"]*)?"[^>]*>(.*?)</{tag}>'
    )


_TEAM = _class_elements("h2", "ScoreCell__TeamName")
_RECORD = _class_elements("div", "Gamestrip__Record")
_SCORE = _class_elements("div", "Gamestrip__Score")
_LINESCORE_OPEN = r'<table\b[^>]*\bclass\s*=\s*"Table Table--align-center"[^>]*>'
_LINESCORE = r"(?s)" + _LINESCORE_OPEN + r"(.*?)</table>"


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def _first(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1)


def _texts(*arrays: Column) -> Column:
    """The elements' texts of several arrays, as one array of arrays: the expression
    that reads a text is long, so the plan has it once."""
    return F.transform(F.array(*arrays), lambda elements: F.transform(elements, html_text))


def _cell_value(cell: Column) -> Column:
    """A linescore cell: all digits -> that integer, other text -> 0."""
    return F.when(cell.rlike(r"^[0-9]+$"), cell.try_cast("int")).otherwise(
        F.when(cell.isNotNull(), F.lit(0))
    )


def _innings(headers: Column, cells: Column, ok: Column) -> Column:
    """Innings 1..9: position of the header cell with text i, then that cell of
    the row; NULL when the header or the cell is absent or the table not ok."""

    def cell(inning: Column) -> Column:
        return F.get(cells, F.array_position(headers, inning).cast("int") - F.lit(1))  # no such header: position 0

    found = F.transform(F.array(*[F.lit(str(i)) for i in INNINGS]), cell)
    return F.transform(found, lambda text: F.when(ok, _cell_value(text)))


def with_visible_part(pages: DataFrame) -> DataFrame:
    """Adds ``_page``: the visible markup of the page, without what is below its first
    table if nothing that is read stands or ends there."""
    html, top, below = F.col("html"), F.col("_top"), F.col("_below")
    above = F.substring_index(html, "</table>", 1)
    rest = F.substring(html.cast("binary"), F.octet_length(above) + 1, F.octet_length(html))  # found by bytes, not by counting characters
    pages = pages.withColumn("_top", F.concat(above, F.lit("</table>"))).withColumn("_below", rest.cast("string"))
    enough = (
        (below != "")
        & ~(below.contains("ScoreCell__TeamName") | below.contains("Gamestrip__") | below.contains("Table Table--align-center"))
        & F.substring_index(top, "ScoreCell__TeamName", -1).contains("</h2>")
        & F.substring_index(top, "Gamestrip__", -1).contains("</div>")
        & ~top.rlike(_UNCLOSED)
    )
    return pages.withColumn("_page", F.regexp_replace(F.when(enough, top).otherwise(html), F.lit(HIDDEN), F.lit("")))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse every landed page row (no de-duplication): adds n_team_names and,
    for pages with two or more names, the parsed columns."""
    pages = with_visible_part(pages).withColumn("_linescore", _first(F.col("_page"), _LINESCORE))
    h, table, body_rows = F.col("_page"), F.col("_linescore"), F.col("_rows")
    pages = pages.withColumn("_rows", _all(_first(table, r"(?s)<tbody\b[^>]*>(.*?)</tbody>"), r"(?s)<tr\b[^>]*>(.*?)</tr>"))

    has_table = h.rlike(_LINESCORE_OPEN)
    has_thead = table.rlike(r"<thead\b")
    has_tbody = table.rlike(r"<tbody\b")
    head_row = _first(_first(table, r"(?s)<thead\b[^>]*>(.*?)</thead>"), r"(?s)<tr\b[^>]*>(.*?)</tr>")
    headers = _all(head_row, r"(?s)<th\b[^>]*>(.*?)</th>")

    def row_cells(i: int) -> Column:
        return _all(F.coalesce(F.get(body_rows, i), F.lit("")), r"(?s)<td\b[^>]*>(.*?)</td>")

    parsed = pages.select(
        "page_id",
        "game_id",
        "game_date",
        "fetched_at",
        F.when(~has_table, F.lit("pending"))
        .when(~has_thead | ~has_tbody, F.lit("missing"))
        .when(F.size(body_rows) < 2, F.lit("pending"))
        .otherwise(F.lit("ok"))
        .alias("innings_state"),
        _texts(_all(h, _TEAM), _all(h, _RECORD), _all(h, _SCORE), headers, row_cells(0), row_cells(1)).alias("_texts"),
    )
    teams, records, scores, headers, away_cells, home_cells = (F.col("_texts")[i] for i in range(6))

    def record(i: int) -> Column:
        r = F.get(records, i)
        return F.coalesce(strip_ws(F.substring_index(r, ",", 1)), F.lit(""))

    ok = F.col("innings_state") == F.lit("ok")
    return parsed.select(
        "page_id",
        "game_id",
        "game_date",
        "fetched_at",
        in_one_step(
            F.size(teams).cast("int").alias("n_team_names"),
            F.get(teams, 0).alias("away_team"),
            F.get(teams, 1).alias("home_team"),
            record(0).alias("away_record"),
            record(1).alias("home_record"),
            digits_to_int(F.get(scores, 0)).alias("away_score"),
            digits_to_int(F.get(scores, 1)).alias("home_score"),
            "innings_state",
            _innings(headers, away_cells, ok).alias("away_innings"),
            _innings(headers, home_cells, ok).alias("home_innings"),
        ),
    )


PARSED_COLUMNS = [
    "page_id",
    "game_id",
    "game_date",
    "fetched_at",
    "away_team",
    "home_team",
    "away_record",
    "home_record",
    "away_score",
    "home_score",
    "innings_state",
    "away_innings",
    "home_innings",
]


def accepted_pages(parsed: DataFrame) -> DataFrame:
    """Parsed page rows with two or more team names (copies not removed)."""
    return parsed.filter(F.col("n_team_names") >= 2).select(*PARSED_COLUMNS)


def parse_boxscore_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct accepted page_id. Pages are parsed before the
    de-duplication so that only small parsed rows are shuffled, never HTML."""
    return accepted_pages(parse_pages(pages)).dropDuplicates(["page_id"])


def boxscore_rejects(pages: DataFrame) -> DataFrame:
    """One row per distinct page_id with fewer than two team names."""
    return (
        parse_pages(pages)
        .filter(F.col("n_team_names") < 2)
        .select(
            "page_id",
            "game_id",
            "game_date",
            "fetched_at",
            F.lit("team_names").alias("reason"),
            "n_team_names",
        )
        .dropDuplicates(["page_id"])
    )
