-- Raw box-score keys that repeat or have a NULL part.
SELECT game_id, team_id, player_id, count(*) AS n
FROM game_details GROUP BY ALL
HAVING count(*) > 1 OR game_id IS NULL OR team_id IS NULL OR player_id IS NULL
