-- available_dates: DuckDB SQL over the landed tables, registered as views by name.
WITH g AS (
    SELECT game_id, game_date, away_team, home_team,
           CAST(trunc(TRY_CAST(away_1th AS DOUBLE)) AS INTEGER) AS a1,
           CAST(trunc(TRY_CAST(home_1th AS DOUBLE)) AS INTEGER) AS h1,
           CASE WHEN away_1th = 'Pending' OR home_1th = 'Pending' THEN 'pending'
                WHEN TRY_CAST(away_1th AS DOUBLE) IS NULL OR TRY_CAST(home_1th AS DOUBLE) IS NULL THEN 'missing'
                ELSE 'final' END AS status
    FROM boxscores
),
pm AS (
    SELECT game_date, away_team, home_team, away_nrfi_batting_rate, home_nrfi_pitching_rate,
           round_even(away_nrfi_batting_rate * home_nrfi_pitching_rate / 100 * 100, 0) / 100 AS predicted_nrfi_probability
    FROM (SELECT k.game_date, k.away_team, k.home_team,
                 coalesce(sa.nrfi_batting_rate, 50.0) AS away_nrfi_batting_rate,
                 coalesce(sh.nrfi_pitching_rate, 50.0) AS home_nrfi_pitching_rate
          FROM (SELECT DISTINCT game_date, away_team, home_team FROM g) k
          LEFT JOIN team_snapshot sa ON sa.team = k.away_team
          LEFT JOIN team_snapshot sh ON sh.team = k.home_team)
)
SELECT min(game_date) AS first_date, max(game_date) AS last_date, count(DISTINCT game_date) AS dates FROM pm
