-- best_bets: DuckDB SQL over the landed tables, registered as views by name.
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
),
s0 AS (
    SELECT p.game_date, p.away_team, p.home_team, r.game_id, p.away_nrfi_batting_rate, p.home_nrfi_pitching_rate,
           p.predicted_nrfi_probability, r.actual_1st_inning_runs,
           coalesce(r.prediction_result, 'Pending') AS prediction_result,
           CASE WHEN p.predicted_nrfi_probability >= 50 AND p.away_nrfi_batting_rate <= 78 THEN 1 ELSE 0 END AS model_prediction,
           CASE WHEN p.predicted_nrfi_probability IS NULL THEN 0 WHEN p.predicted_nrfi_probability >= 70 THEN 5
                WHEN p.predicted_nrfi_probability >= 65 THEN 4 WHEN p.predicted_nrfi_probability >= 55 THEN 3
                WHEN p.predicted_nrfi_probability >= 50 THEN 2 WHEN p.predicted_nrfi_probability >= 45 THEN 1 ELSE 0 END AS tier
    FROM pm p LEFT JOIN r ON r.game_date = p.game_date AND r.away_team = p.away_team AND r.home_team = p.home_team
),
s AS (
    SELECT game_date, away_team, home_team, game_id, away_nrfi_batting_rate, home_nrfi_pitching_rate,
           predicted_nrfi_probability, tier,
           CASE WHEN tier > 0 THEN repeat('🔥', tier) ELSE 'no value' END AS fireball_rating,
           actual_1st_inning_runs, prediction_result, model_prediction,
           CASE WHEN model_prediction = 1 THEN '✅ HIT' ELSE '❌ MISS' END AS model_prediction_result,
           CASE WHEN tier <= 1 THEN 'Weak' WHEN model_prediction = 1 AND tier >= 3 THEN 'Strong'
                WHEN model_prediction = 1 AND tier = 2 THEN 'Medium' ELSE 'Caution' END AS confidence_label,
           CASE WHEN model_prediction = 1 AND prediction_result = '✅ HIT' THEN 1 ELSE 0 END AS model_correct
    FROM s0
),
d AS (SELECT max(game_date) AS day FROM r)
SELECT game_id, away_team, home_team, fireball_rating, model_prediction_result, confidence_label,
       CAST(CASE confidence_label WHEN 'Strong' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Caution' THEN 3 WHEN 'Weak' THEN 4 END AS INTEGER) AS label_order, predicted_nrfi_probability
FROM s, d WHERE s.game_date = d.day AND predicted_nrfi_probability >= 70
