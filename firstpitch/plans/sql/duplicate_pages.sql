-- duplicate_pages: DuckDB SQL over the landed tables, registered as views by name.
SELECT page_id, any_value(game_id) AS game_id, count(*) AS copies
FROM boxscore_pages GROUP BY page_id HAVING count(*) >= 2
