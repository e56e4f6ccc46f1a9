-- Open versions of the 2021 dimension against the 2022 snapshot.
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
),
prev AS (
    SELECT player_name, current_season, scoring_class, is_active,
           lag(scoring_class) OVER w AS previous_scoring_class,
           lag(is_active) OVER w AS previous_is_active,
           lag(current_season) OVER w AS previous_season
    FROM snaps WHERE current_season <= 2021
    WINDOW w AS (PARTITION BY player_name ORDER BY current_season)
),
flagged AS (
    SELECT *, CASE WHEN previous_season IS NULL THEN 0
                   WHEN scoring_class IS DISTINCT FROM previous_scoring_class
                     OR is_active IS DISTINCT FROM previous_is_active THEN 1 ELSE 0 END AS change_indicator
    FROM prev
),
streaks AS (
    SELECT *, sum(change_indicator) OVER (PARTITION BY player_name ORDER BY current_season
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_identifier
    FROM flagged
),
scd AS (
    SELECT player_name, scoring_class, is_active,
           CAST(min(current_season) AS INTEGER) AS start_season,
           CAST(max(current_season) AS INTEGER) AS end_season,
           2021 AS current_season
    FROM streaks GROUP BY player_name, streak_identifier, scoring_class, is_active
),
o AS (SELECT * FROM scd WHERE end_season = 2021),
n AS (SELECT * FROM snaps WHERE current_season = 2022)
SELECT coalesce(o.player_name, n.player_name) AS player_name,
       CASE WHEN o.player_name IS NULL THEN 'new'
            WHEN n.player_name IS NULL THEN 'missing'
            WHEN o.scoring_class IS DISTINCT FROM n.scoring_class
              OR o.is_active IS DISTINCT FROM n.is_active THEN 'changed'
            ELSE 'unchanged' END AS change_type,
       o.scoring_class AS old_scoring_class, o.is_active AS old_is_active,
       n.scoring_class AS new_scoring_class, n.is_active AS new_is_active
FROM o FULL JOIN n ON o.player_name = n.player_name
