-- All-time largest value of each attribute per player.
SELECT player_name, max(height) AS height, max(college) AS college, max(country) AS country,
       max(draft_year) AS draft_year, max(draft_round) AS draft_round, max(draft_number) AS draft_number
FROM player_seasons GROUP BY player_name
