-- Player-by-season grid from the first season (or 1996) through 2022.
SELECT player_name, CAST(unnest(generate_series(greatest(min(season), 1996), 2022)) AS INTEGER) AS season
FROM player_seasons GROUP BY player_name HAVING greatest(min(season), 1996) <= 2022
