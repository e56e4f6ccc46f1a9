-- The distinct records up to 2001.
SELECT DISTINCT player_name, season, gp, pts, reb, ast FROM player_seasons WHERE season <= 2001
