-- Distinct (user, day) pairs of counted events.
WITH counted AS (
    SELECT user_id, TRY_CAST(event_time AS TIMESTAMP) AS ts,
           CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
)
SELECT DISTINCT user_id, day AS date_active FROM counted
