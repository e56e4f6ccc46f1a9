-- First, last and distinct seasons per player.
SELECT player_name, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT season) AS seasons_played
FROM player_seasons GROUP BY player_name
