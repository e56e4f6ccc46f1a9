-- Distinct users of every range of days, each range counted by itself.
WITH counted AS (
    SELECT user_id, host, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
seen AS (
    SELECT DISTINCT host, day, user_id FROM counted
    UNION ALL
    SELECT DISTINCT NULL, day, user_id FROM counted
),
days AS (SELECT DISTINCT day FROM counted),
ranges AS (
    SELECT host, a.day AS start_date, b.day AS end_date
    FROM (SELECT DISTINCT host FROM seen), days a JOIN days b ON a.day <= b.day
)
SELECT r.host, r.start_date, r.end_date, count(DISTINCT s.user_id) AS active_users
FROM ranges r
LEFT JOIN seen s ON s.host IS NOT DISTINCT FROM r.host AND s.day BETWEEN r.start_date AND r.end_date
GROUP BY ALL
