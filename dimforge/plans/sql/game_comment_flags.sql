-- Case-sensitive comment tokens as booleans.
SELECT game_id, team_id, player_id, comment,
       coalesce(strpos(comment, 'DNP') > 0, false) AS dim_did_not_play,
       coalesce(strpos(comment, 'DND') > 0, false) AS dim_did_not_dress,
       coalesce(strpos(comment, 'NWT') > 0, false) AS dim_not_with_team
FROM game_details
