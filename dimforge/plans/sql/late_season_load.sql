-- Versions as of 2022 from all records and from those without season 2015, side by
-- side.  A version starts where the season before says something else, and lasts
-- until the season before the next one that does.
WITH r AS (
    SELECT DISTINCT player_name, season, pts, whole
    FROM player_seasons, (VALUES (true), (false)) v(whole) WHERE whole OR season <> 2015
),
grid AS (
    SELECT whole, player_name, unnest(generate_series(greatest(min(season), 1996), 2022)) AS s
    FROM r GROUP BY whole, player_name HAVING min(season) <= 2022
),
state AS (
    SELECT g.whole, g.player_name, g.s, l.season = g.s AS is_active,
           CASE WHEN l.pts > 20 THEN 'star' WHEN l.pts > 15 THEN 'good' WHEN l.pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class
    FROM grid g
    ASOF LEFT JOIN (SELECT * FROM r WHERE season >= 1996) l
      ON l.whole = g.whole AND l.player_name = g.player_name AND g.s >= l.season
),
versions AS (
    SELECT a.whole, a.player_name, a.scoring_class, a.is_active, a.s AS start_season, coalesce(min(b.s) - 1, 2022) AS end_season
    FROM state a
    LEFT JOIN state p ON p.whole = a.whole AND p.player_name = a.player_name AND p.s = a.s - 1
    LEFT JOIN state b ON b.whole = a.whole AND b.player_name = a.player_name AND b.s > a.s
         AND (b.scoring_class, b.is_active) IS DISTINCT FROM (a.scoring_class, a.is_active)
    WHERE p.s IS NULL OR (p.scoring_class, p.is_active) IS DISTINCT FROM (a.scoring_class, a.is_active)
    GROUP BY a.whole, a.player_name, a.scoring_class, a.is_active, a.s
)
SELECT player_name,
       CASE WHEN count(*) = 2 THEN 'kept' WHEN bool_and(whole) THEN 'added' ELSE 'removed' END AS change,
       CAST(start_season AS INTEGER) AS start_season, CAST(end_season AS INTEGER) AS end_season, scoring_class, is_active
FROM versions GROUP BY ALL
