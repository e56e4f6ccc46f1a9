-- The streamed per-day distinct users end equal to the batch counts.
WITH counted AS (
    SELECT user_id, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
)
SELECT day AS date, count(DISTINCT user_id) AS active_users FROM counted GROUP BY day
