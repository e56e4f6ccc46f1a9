-- Game facts with the player version valid in their season.
WITH g AS (SELECT DISTINCT * FROM games),
d AS (SELECT DISTINCT * FROM game_details),
parsed AS (
    SELECT d.*,
           CASE WHEN regexp_full_match(trim(split_part("min", ':', 1)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(trim(split_part("min", ':', 1)) AS DOUBLE) END AS mm,
           CASE WHEN strpos("min", ':') = 0 THEN 0.0
                WHEN regexp_full_match(trim(split_part("min", ':', 2)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(trim(split_part("min", ':', 2)) AS DOUBLE) END AS ss
    FROM d
),
fact AS (
    SELECT g.game_date_est AS dim_game_date, g.season AS dim_season, p.team_id AS dim_team_id,
           p.player_id AS dim_player_id, p.player_name AS dim_player_name,
           p.start_position AS dim_start_position,
           p.team_id = g.home_team_id AS dim_is_playing_at_home,
           coalesce(strpos(p.comment, 'DNP') > 0, false) AS dim_did_not_play,
           coalesce(strpos(p.comment, 'DND') > 0, false) AS dim_did_not_dress,
           coalesce(strpos(p.comment, 'NWT') > 0, false) AS dim_not_with_team,
           CASE WHEN p."min" IS NULL OR p."min" = '' THEN NULL ELSE CAST(p.mm + p.ss / 60 AS FLOAT) END AS m_minutes,
           p.fgm AS m_fgm, p.fga AS m_fga, p.fg3m AS m_fg3m, p.fg3a AS m_fg3a, p.ftm AS m_ftm,
           p.fta AS m_fta, p.oreb AS m_oreb, p.dreb AS m_dreb, p.reb AS m_reb, p.ast AS m_ast,
           p.stl AS m_stl, p.blk AS m_blk, p."TO" AS m_turnovers, p.pf AS m_pf, p.pts AS m_pts,
           p.plus_minus AS m_plus_minus
    FROM parsed p JOIN g ON p.game_id = g.game_id
),
r AS (SELECT DISTINCT * FROM player_seasons),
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
    FROM snaps WHERE current_season <= 2022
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
           2022 AS current_season
    FROM streaks GROUP BY player_name, streak_identifier, scoring_class, is_active
)
SELECT f.dim_game_date, f.dim_season, f.dim_team_id, f.dim_player_id, f.dim_player_name, f.m_minutes, f.m_pts,
       v.scoring_class, v.is_active, v.start_season, v.end_season
FROM fact f LEFT JOIN scd v
  ON v.player_name = f.dim_player_name AND f.dim_season BETWEEN v.start_season AND v.end_season
