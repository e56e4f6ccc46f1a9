-- Monthly arrays of daily hit counts, ending at the last day in its month.
WITH counted AS (
    SELECT user_id, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
hits AS (SELECT user_id, day, count(*) AS n FROM counted GROUP BY ALL),
months AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', day) AS DATE) AS month_start FROM hits
),
lengths AS (
    SELECT month_start,
           CASE WHEN month_start = CAST(date_trunc('month', (SELECT max(day) FROM hits)) AS DATE)
                THEN day((SELECT max(day) FROM hits)) ELSE day(last_day(month_start)) END AS n
    FROM (SELECT DISTINCT month_start FROM months)
),
slots AS (
    SELECT m.user_id, m.month_start, unnest(generate_series(1, l.n)) AS i
    FROM months m JOIN lengths l USING (month_start)
),
arrays AS (
    SELECT s.user_id, s.month_start, 'site_hits' AS metric_name,
           list(CAST(coalesce(h.n, 0) AS INTEGER) ORDER BY s.i) AS metrics_array
    FROM slots s LEFT JOIN hits h
      ON h.user_id = s.user_id AND h.day = s.month_start + CAST(s.i - 1 AS INTEGER)
    GROUP BY s.user_id, s.month_start
)
SELECT * FROM arrays
