-- Visits: hits of a user put in order, a new visit after more than 30 minutes without one.
WITH hits AS (
    SELECT user_id, TRY_CAST(event_time AS TIMESTAMP) AS ts, host, url, referrer
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
ordered AS (
    SELECT *, row_number() OVER w AS n, ts - lag(ts) OVER w > INTERVAL 30 MINUTE AS paused
    FROM hits WINDOW w AS (PARTITION BY user_id ORDER BY ts, url NULLS LAST, referrer NULLS LAST)
),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY n) AS visit FROM ordered
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS hits, count(DISTINCT host) AS hosts,
       (array_agg(url ORDER BY n))[1] AS entry_url, (array_agg(referrer ORDER BY n))[1] AS entry_referrer
FROM numbered GROUP BY user_id, visit
