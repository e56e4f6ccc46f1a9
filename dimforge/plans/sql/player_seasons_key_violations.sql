-- Player-season keys that repeat or have a NULL part.
SELECT player_name, season, count(*) AS n FROM player_seasons GROUP BY ALL
HAVING count(*) > 1 OR player_name IS NULL OR season IS NULL
