-- Each user's first hit.
WITH hits AS (
    SELECT user_id, TRY_CAST(event_time AS TIMESTAMP) AS ts, host, url, referrer, device_id
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
)
SELECT user_id, ts AS first_seen, host, url, referrer, device_id FROM hits
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY ts, host NULLS LAST, url NULLS LAST, referrer NULLS LAST, device_id NULLS LAST
) = 1
