-- predict_games_as_of: DuckDB SQL over the landed tables, registered as views by name.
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
, pr AS (
    SELECT x.game_id, x.side,
           count(l.game_id) AS n,
           count(l.game_id) FILTER (WHERE coalesce(l.runs_1st, 0) = 0) AS bat0,
           count(l.game_id) FILTER (WHERE coalesce(l.allowed_1st, 0) = 0) AS pit0
    FROM log x LEFT JOIN log l ON l.team = x.team AND l.status = 'final' AND l.game_date < x.game_date
    GROUP BY x.game_id, x.side
), q AS (
    SELECT g.game_id, g.game_date, g.away_team, g.home_team,
           a.n AS away_prior_games, h.n AS home_prior_games,
           CASE WHEN a.n > 0 THEN round_even(CAST(a.bat0 AS DOUBLE) / a.n * 100 * 100, 0) / 100 ELSE 50.0 END AS away_nrfi_batting_rate,
           CASE WHEN h.n > 0 THEN round_even(CAST(h.pit0 AS DOUBLE) / h.n * 100 * 100, 0) / 100 ELSE 50.0 END AS home_nrfi_pitching_rate
    FROM g JOIN pr a ON a.game_id = g.game_id AND a.side = 'away' JOIN pr h ON h.game_id = g.game_id AND h.side = 'home'
)
SELECT *, round_even(away_nrfi_batting_rate * home_nrfi_pitching_rate / 100 * 100, 0) / 100 AS predicted_nrfi_probability FROM q
