-- Tier and activity in 2010 equal the 2010 snapshot.
WITH r AS (SELECT DISTINCT * FROM player_seasons),
attrs AS (
    SELECT player_name, max(height) AS height, max(college) AS college, max(country) AS country,
           max(draft_year) AS draft_year, max(draft_round) AS draft_round, max(draft_number) AS draft_number,
           min(season) AS first_season
    FROM r GROUP BY player_name
),
grid AS (
    SELECT player_name, unnest(generate_series(greatest(first_season, 1996), 2022)) AS s
    FROM attrs WHERE greatest(first_season, 1996) <= 2022
),
hist AS (
    SELECT g.player_name, g.s,
           list({'season': r.season, 'gp': r.gp, 'pts': r.pts, 'reb': r.reb, 'ast': r.ast} ORDER BY r.season)
               FILTER (WHERE r.season IS NOT NULL) AS seasons,
           (list(r.pts ORDER BY r.season DESC) FILTER (WHERE r.season IS NOT NULL))[1] AS last_pts,
           max(r.season) AS last_season
    FROM grid g LEFT JOIN r ON r.player_name = g.player_name AND r.season BETWEEN 1996 AND g.s
    GROUP BY g.player_name, g.s
),
snaps AS (
    SELECT a.player_name, a.height, a.college, a.country, a.draft_year, a.draft_round, a.draft_number,
           coalesce(h.seasons, []) AS seasons,
           CASE WHEN h.last_pts > 20 THEN 'star' WHEN h.last_pts > 15 THEN 'good' WHEN h.last_pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
           CAST(h.s - h.last_season AS INTEGER) AS years_since_last_active,
           h.last_season = h.s AS is_active,
           CAST(h.s AS INTEGER) AS current_season
    FROM hist h JOIN attrs a ON a.player_name = h.player_name
)
SELECT player_name, scoring_class, is_active FROM snaps WHERE current_season = 2010
