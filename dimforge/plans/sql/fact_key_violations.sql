-- Fact keys that repeat or have a NULL part.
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
)
SELECT dim_game_date, dim_team_id, dim_player_id, count(*) AS n
FROM fact GROUP BY ALL
HAVING count(*) > 1 OR dim_game_date IS NULL OR dim_team_id IS NULL OR dim_player_id IS NULL
