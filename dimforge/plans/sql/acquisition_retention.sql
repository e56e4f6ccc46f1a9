-- Users by the host and referring site of their first hit, and whether any later hit falls within 7 or 28 days.
WITH hits AS (
    SELECT user_id, TRY_CAST(event_time AS TIMESTAMP) AS ts, host, url, referrer, device_id
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
firsts AS (
    SELECT user_id, CAST(ts AS DATE) AS day, host, nullif(regexp_extract(referrer, '^[a-z]+://([^/?#:]+)', 1), '') AS referrer_host
    FROM hits
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY ts, host NULLS LAST, url NULLS LAST, referrer NULLS LAST, device_id NULLS LAST
    ) = 1
),
users AS (
    SELECT f.*, (SELECT max(CAST(ts AS DATE)) FROM hits) - f.day AS followed,
           EXISTS (FROM hits h WHERE h.user_id = f.user_id AND CAST(h.ts AS DATE) BETWEEN f.day + 1 AND f.day + 7) AS back_7,
           EXISTS (FROM hits h WHERE h.user_id = f.user_id AND CAST(h.ts AS DATE) BETWEEN f.day + 1 AND f.day + 28) AS back_28
    FROM firsts f
)
SELECT host, referrer_host, count(*) AS new_users,
       count(*) FILTER (followed >= 7) AS followed_7d, count(*) FILTER (followed >= 7 AND back_7) AS returned_7d,
       count(*) FILTER (followed >= 28) AS followed_28d, count(*) FILTER (followed >= 28 AND back_28) AS returned_28d
FROM users GROUP BY host, referrer_host
