-- For each active day, the user's days up to it, and the day before the next one.
WITH counted AS (
    SELECT user_id, host, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
days AS (SELECT DISTINCT user_id, day FROM counted)
SELECT CAST(d.user_id AS VARCHAR) AS user_id,
       d.day AS valid_from,
       CAST((SELECT min(n.day) FROM days n WHERE n.user_id = d.user_id AND n.day > d.day) - INTERVAL 1 DAY AS DATE) AS valid_to,
       list(p.day ORDER BY p.day DESC) AS dates_active
FROM days d JOIN days p ON p.user_id = d.user_id AND p.day <= d.day
GROUP BY d.user_id, d.day
