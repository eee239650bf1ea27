"""Writers for interchange formats."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firstpitch.sources.tables import INNINGS

# Header names of the original wide boxscore CSV, in column order.
WIDE_HEADER = (
    ["Game Date", "Away Team", "Away Record", "Away Score", "Home Team", "Home Record", "Home Score"]
    + [f"Away {i}th" for i in INNINGS]
    + [f"Home {i}th" for i in INNINGS]
    + ["YRFI"]
)

WIDE_COLUMNS = (
    ["game_date", "away_team", "away_record", "away_score", "home_team", "home_record", "home_score"]
    + [f"away_{i}th" for i in INNINGS]
    + [f"home_{i}th" for i in INNINGS]
    + ["yrfi"]
)


def write_wide_csv(wide: DataFrame, path: str) -> None:
    """One CSV file with a header row and no index column, rows in position
    order. The rows are range-sorted by position across tasks and coalesced
    only for the final write, which a single file requires."""
    out = wide.orderBy("position").select(*[wide[c].alias(h) for c, h in zip(WIDE_COLUMNS, WIDE_HEADER)])
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
