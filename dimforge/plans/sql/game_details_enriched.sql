-- Box-score rows of known games with the game's date, season and teams.
SELECT d.game_id, d.team_id, d.team_abbreviation, d.team_city, d.player_id, d.player_name, d.nickname, d.start_position, d.comment, d."min", d.fgm, d.fga, d.fg_pct, d.fg3m, d.fg3a, d.fg3_pct, d.ftm, d.fta, d.ft_pct, d.oreb, d.dreb, d.reb, d.ast, d.stl, d.blk, d."TO", d.pf, d.pts, d.plus_minus, g.game_date_est, g.season, g.home_team_id, g.visitor_team_id
FROM game_details d JOIN (SELECT DISTINCT * FROM games) g ON d.game_id = g.game_id
