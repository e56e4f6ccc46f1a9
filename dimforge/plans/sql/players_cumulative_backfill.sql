-- Cumulative player dimension: every season from the first through the last.
WITH r AS (SELECT DISTINCT * FROM player_seasons),
grid AS (
    SELECT player_name, unnest(generate_series(min(season), (SELECT max(season) FROM r))) AS s
    FROM r GROUP BY player_name
),
cum AS (
    SELECT g.player_name,
           arg_max(r.height, r.season) FILTER (WHERE r.height IS NOT NULL) AS height,
           arg_max(r.college, r.season) FILTER (WHERE r.college IS NOT NULL) AS college,
           arg_max(r.country, r.season) FILTER (WHERE r.country IS NOT NULL) AS country,
           arg_max(r.draft_year, r.season) FILTER (WHERE r.draft_year IS NOT NULL) AS draft_year,
           arg_max(r.draft_round, r.season) FILTER (WHERE r.draft_round IS NOT NULL) AS draft_round,
           arg_max(r.draft_number, r.season) FILTER (WHERE r.draft_number IS NOT NULL) AS draft_number,
           list({'season': r.season, 'gp': r.gp, 'pts': r.pts, 'reb': r.reb, 'ast': r.ast} ORDER BY r.season) AS seasons_stats,
           CASE WHEN (list(r.pts ORDER BY r.season DESC))[1] > 20 THEN 'star' WHEN (list(r.pts ORDER BY r.season DESC))[1] > 15 THEN 'good' WHEN (list(r.pts ORDER BY r.season DESC))[1] > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
           CAST(g.s - max(r.season) AS INTEGER) AS years_since_last_season,
           CAST(g.s AS INTEGER) AS current_season
    FROM grid g JOIN r ON r.player_name = g.player_name AND r.season <= g.s
    GROUP BY g.player_name, g.s
)
SELECT * FROM cum
