-- predict_games: DuckDB SQL over the landed tables, registered as views by name.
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
),
stats AS (
    SELECT team,
           count(*) FILTER (WHERE coalesce(runs_1st, 0) = 0) AS batting_nrfi_games,
           count(*) AS batting_total_games,
           CAST(count(*) FILTER (WHERE coalesce(runs_1st, 0) = 0) AS DOUBLE) / count(*) * 100 AS batting_nrfi_pct,
           count(*) FILTER (WHERE coalesce(allowed_1st, 0) = 0) AS pitching_nrfi_games,
           count(*) AS pitching_total_games,
           CAST(count(*) FILTER (WHERE coalesce(allowed_1st, 0) = 0) AS DOUBLE) / count(*) * 100 AS pitching_nrfi_pct
    FROM log 
    GROUP BY team
),
board AS (
    SELECT team, nrfi_batting_rate, nrfi_pitching_rate,
           round_even(nrfi_batting_rate * nrfi_pitching_rate / 100 * 100, 0) / 100 AS nrfi_overall_probability
    FROM (SELECT team,
                 round_even(batting_nrfi_pct * 100, 0) / 100 AS nrfi_batting_rate,
                 round_even(pitching_nrfi_pct * 100, 0) / 100 AS nrfi_pitching_rate
          FROM stats)
)
SELECT g.game_id, g.game_date, g.away_team, g.home_team,
       ba.nrfi_batting_rate AS away_nrfi_batting_rate, bh.nrfi_pitching_rate AS home_nrfi_pitching_rate,
       round_even(ba.nrfi_batting_rate * bh.nrfi_pitching_rate / 100 * 100, 0) / 100 AS predicted_nrfi_probability,
       CASE WHEN g.status = 'final' AND g.a1 = 0 AND g.h1 = 0 THEN 1 ELSE 0 END AS nrfi
FROM g LEFT JOIN board ba ON ba.team = g.away_team LEFT JOIN board bh ON bh.team = g.home_team
