-- One box-score row per game, team and player.
SELECT DISTINCT * FROM game_details
