-- First and latest points per game up to 2001 and latest / first.
WITH r AS (SELECT DISTINCT * FROM player_seasons WHERE season <= 2001),
fl AS (
    SELECT player_name, (list(pts ORDER BY season))[1] AS first_season, (list(pts ORDER BY season DESC))[1] AS latest_season
    FROM r GROUP BY player_name
)
SELECT player_name, first_season, latest_season,
       CAST(latest_season AS DOUBLE) / CASE WHEN first_season = 0 THEN 1.0 ELSE CAST(first_season AS DOUBLE) END AS improve_pct
FROM fl
