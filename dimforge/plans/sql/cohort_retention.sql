-- Users of each first day, and how many of them are active on each later day.
WITH days AS (
    SELECT DISTINCT user_id, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
cohorts AS (SELECT first_day, count(*) AS n FROM firsts GROUP BY first_day),
grid AS (
    SELECT first_day, n, CAST(unnest(generate_series(0, (SELECT max(day) FROM days) - first_day)) AS INTEGER) AS k FROM cohorts
)
SELECT g.first_day AS first_active_date, g.k AS days_since_first, g.n AS cohort_users,
       count(d.user_id) AS active_users, count(d.user_id) / g.n AS retention
FROM grid g JOIN firsts f ON f.first_day = g.first_day
LEFT JOIN days d ON d.user_id = f.user_id AND d.day = g.first_day + g.k
GROUP BY g.first_day, g.k, g.n
