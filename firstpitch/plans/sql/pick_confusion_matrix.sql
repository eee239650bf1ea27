-- pick_confusion_matrix: DuckDB SQL over the landed tables, registered as views by name.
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
),
r AS (
    SELECT g.game_id, p.game_date, p.away_team, p.home_team, p.away_nrfi_batting_rate,
           p.home_nrfi_pitching_rate, p.predicted_nrfi_probability,
           g.a1 AS away_1st, g.h1 AS home_1st,
           coalesce(g.a1, 0) + coalesce(g.h1, 0) AS actual_1st_inning_runs,
           CASE WHEN coalesce(g.a1, 0) + coalesce(g.h1, 0) = 0 THEN '✅ HIT' ELSE '❌ MISS' END AS prediction_result
    FROM pm p JOIN g ON g.game_date = p.game_date AND g.away_team = p.away_team AND g.home_team = p.home_team
    WHERE g.status <> 'pending'
)
, t AS (
    SELECT CASE WHEN actual_1st_inning_runs = 0 THEN 1 ELSE 0 END AS y, CASE WHEN predicted_nrfi_probability >= 50 AND away_nrfi_batting_rate <= 78 THEN 1 ELSE 0 END AS p FROM r
)
SELECT a.actual, b.predicted, count(t.y) AS count
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) b(predicted)
LEFT JOIN t ON t.y = a.actual AND t.p = b.predicted
GROUP BY a.actual, b.predicted
