-- Hits of a user put in order; each leads to the next within 30 minutes, or ends the visit.
WITH hits AS (
    SELECT user_id, TRY_CAST(event_time AS TIMESTAMP) AS ts, host, url, referrer, device_id
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
ordered AS (
    SELECT url, lead(url) OVER w AS next_url, lead(ts) OVER w - ts <= INTERVAL 30 MINUTE AS goes_on,
           ts - lag(ts) OVER w <= INTERVAL 30 MINUTE AS continues
    FROM hits WHERE url IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, url)
),
steps AS (
    SELECT url AS from_url, CASE WHEN goes_on THEN next_url END AS to_url FROM ordered
    UNION ALL
    SELECT NULL, url FROM ordered WHERE continues IS NOT TRUE
)
SELECT from_url, to_url, count(*) AS moves FROM steps GROUP BY from_url, to_url
