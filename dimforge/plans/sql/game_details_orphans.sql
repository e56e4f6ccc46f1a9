-- Box-score rows whose game is unknown.
SELECT d.game_id, d.team_id, d.team_abbreviation, d.team_city, d.player_id, d.player_name, d.nickname, d.start_position, d.comment, d."min", d.fgm, d.fga, d.fg_pct, d.fg3m, d.fg3a, d.fg3_pct, d.ftm, d.fta, d.ft_pct, d.oreb, d.dreb, d.reb, d.ast, d.stl, d.blk, d."TO", d.pf, d.pts, d.plus_minus FROM game_details d
WHERE NOT EXISTS (SELECT 1 FROM games g WHERE g.game_id = d.game_id)
