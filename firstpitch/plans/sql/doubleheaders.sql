-- doubleheaders: DuckDB SQL over the landed tables, registered as views by name.
WITH g AS (
    SELECT game_id, game_date, away_team, home_team,
           CAST(trunc(TRY_CAST(away_1th AS DOUBLE)) AS INTEGER) AS a1,
           CAST(trunc(TRY_CAST(home_1th AS DOUBLE)) AS INTEGER) AS h1,
           CASE WHEN away_1th = 'Pending' OR home_1th = 'Pending' THEN 'pending'
                WHEN TRY_CAST(away_1th AS DOUBLE) IS NULL OR TRY_CAST(home_1th AS DOUBLE) IS NULL THEN 'missing'
                ELSE 'final' END AS status
    FROM boxscores
)
SELECT game_date, away_team, home_team, count(*) AS games, list_sort(list(game_id)) AS game_ids
FROM g GROUP BY game_date, away_team, home_team HAVING count(*) >= 2
