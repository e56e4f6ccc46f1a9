-- Hits of the last 7 and 28 days, counted from the log for every user and day.
WITH counted AS (
    SELECT user_id, host, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
hits AS (SELECT user_id, day, count(*) AS n FROM counted GROUP BY ALL),
grid AS (
    SELECT user_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT user_id, min(day) AS f FROM hits GROUP BY user_id), (SELECT max(day) AS l FROM hits)
)
SELECT g.user_id, g.date,
       CAST(coalesce(sum(h.n) FILTER (WHERE h.day > g.date - 7), 0) AS BIGINT) AS hits_7d,
       CAST(coalesce(sum(h.n), 0) AS BIGINT) AS hits_28d
FROM grid g LEFT JOIN hits h ON h.user_id = g.user_id AND h.day BETWEEN g.date - 27 AND g.date
GROUP BY ALL
