-- Hits per user and month; equals the user's counted events in the month.
WITH counted AS (
    SELECT user_id, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
)
SELECT user_id, CAST(date_trunc('month', day) AS DATE) AS month_start, 'site_hits' AS metric_name,
       count(*) AS total_hits
FROM counted GROUP BY ALL
