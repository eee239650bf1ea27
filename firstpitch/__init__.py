"""firstpitch: first-inning (NRFI / YRFI) analytics on Spark DataFrames.

Landed scoreboard JSON, boxscore HTML and weekly starter grids are parsed into
typed tables, kept current with batch and streaming upserts, turned into team
rates and matchup probabilities, settled against real outcomes, fed to MLlib
classifiers and summarised in dashboard reports. Every public function takes
and returns DataFrames; nothing reads the clock.
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]
