-- Distinct users per day over trailing 1, 7 and 32 day windows.
WITH counted AS (
    SELECT user_id, TRY_CAST(event_time AS TIMESTAMP) AS ts,
           CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
days AS (SELECT DISTINCT user_id, day FROM counted),
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS d FROM days
)
SELECT c.d AS date,
       count(DISTINCT u.user_id) FILTER (WHERE u.day = c.d) AS daily_active_users,
       count(DISTINCT u.user_id) FILTER (WHERE u.day >= c.d - 6) AS weekly_active_users,
       count(DISTINCT u.user_id) AS monthly_active_users
FROM calendar c LEFT JOIN days u ON u.day BETWEEN c.d - 31 AND c.d
GROUP BY c.d
