-- Versions of (tier, activity) as of 2021.
-- A version starts where the season before says something else, and lasts until
-- the season before the next one that does.
WITH r AS (SELECT DISTINCT player_name, season, pts FROM player_seasons),
grid AS (
    SELECT player_name, unnest(generate_series(greatest(min(season), 1996), 2021)) AS s
    FROM r GROUP BY player_name HAVING min(season) <= 2021
),
state AS (
    SELECT g.player_name, g.s, l.season = g.s AS is_active,
           CASE WHEN l.pts > 20 THEN 'star' WHEN l.pts > 15 THEN 'good' WHEN l.pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class
    FROM grid g
    ASOF LEFT JOIN (SELECT * FROM r WHERE season >= 1996) l ON l.player_name = g.player_name AND g.s >= l.season
)
SELECT a.player_name, a.scoring_class, a.is_active,
       CAST(a.s AS INTEGER) AS start_season,
       CAST(coalesce(min(b.s) - 1, 2021) AS INTEGER) AS end_season,
       2021 AS current_season
FROM state a
LEFT JOIN state p ON p.player_name = a.player_name AND p.s = a.s - 1
LEFT JOIN state b ON b.player_name = a.player_name AND b.s > a.s
     AND (b.scoring_class, b.is_active) IS DISTINCT FROM (a.scoring_class, a.is_active)
WHERE p.s IS NULL OR (p.scoring_class, p.is_active) IS DISTINCT FROM (a.scoring_class, a.is_active)
GROUP BY a.player_name, a.scoring_class, a.is_active, a.s
