-- team_game_log: DuckDB SQL over the landed tables, registered as views by name.
WITH g AS (
    SELECT game_id, game_date, away_team, home_team,
           CAST(trunc(TRY_CAST(away_1th AS DOUBLE)) AS INTEGER) AS a1,
           CAST(trunc(TRY_CAST(home_1th AS DOUBLE)) AS INTEGER) AS h1,
           CASE WHEN away_1th = 'Pending' OR home_1th = 'Pending' THEN 'pending'
                WHEN TRY_CAST(away_1th AS DOUBLE) IS NULL OR TRY_CAST(home_1th AS DOUBLE) IS NULL THEN 'missing'
                ELSE 'final' END AS status
    FROM boxscores
),
log AS (
    SELECT game_id, 'away' AS side, game_date, away_team AS team, home_team AS opponent,
           a1 AS runs_1st, h1 AS allowed_1st, status FROM g
    UNION ALL
    SELECT game_id, 'home' AS side, game_date, home_team AS team, away_team AS opponent,
           h1 AS runs_1st, a1 AS allowed_1st, status FROM g
)
SELECT game_id, side, game_date, team, opponent, runs_1st, allowed_1st,
       CASE WHEN coalesce(runs_1st, 0) > 0 THEN 1 ELSE 0 END AS scored,
       CASE WHEN coalesce(allowed_1st, 0) > 0 THEN 1 ELSE 0 END AS allowed, status
FROM log
