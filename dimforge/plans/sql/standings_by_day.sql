-- League table after each game day: all earlier results counted anew for every day.
WITH decided AS (
    SELECT DISTINCT game_id, season, game_date_est AS day, home_team_id, visitor_team_id, home_team_wins
    FROM games WHERE home_team_wins IN (0, 1)
),
results AS (
    SELECT season, day, home_team_id AS team_id, home_team_wins AS won FROM decided
    UNION ALL
    SELECT season, day, visitor_team_id, 1 - home_team_wins FROM decided
),
tables AS (
    SELECT d.season, d.day, r.team_id, sum(r.won)::BIGINT AS wins, (count(*) - sum(r.won))::BIGINT AS losses
    FROM (SELECT DISTINCT season, day FROM results) d JOIN results r ON r.season = d.season AND r.day <= d.day
    GROUP BY ALL
)
SELECT t.season, t.day AS game_date, t.team_id, t.wins, t.losses, t.wins / (t.wins + t.losses) AS win_share,
       (SELECT count(*) + 1 FROM tables o
        WHERE o.season = t.season AND o.day = t.day
          AND o.wins * (t.wins + t.losses) > t.wins * (o.wins + o.losses)) AS place
FROM tables t
