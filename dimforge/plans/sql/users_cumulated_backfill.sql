-- Every daily snapshot of each user's active dates, newest first.
WITH counted AS (
    SELECT user_id, TRY_CAST(event_time AS TIMESTAMP) AS ts,
           CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
days AS (SELECT DISTINCT user_id, day FROM counted),
grid AS (
    SELECT user_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT user_id, min(day) AS f FROM days GROUP BY user_id),
         (SELECT max(day) AS l FROM days)
),
snapshots AS (
    SELECT CAST(g.user_id AS VARCHAR) AS user_id,
           list(d.day ORDER BY d.day DESC) AS dates_active,
           g.date
    FROM grid g JOIN days d ON d.user_id = g.user_id AND d.day <= g.date
    GROUP BY g.user_id, g.date
)
SELECT * FROM snapshots
