-- Every user on every day: active within the flag's days, and the day before?
WITH days AS (
    SELECT DISTINCT user_id, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS d FROM days
),
flags AS (SELECT * FROM (VALUES ('daily', 1), ('weekly', 7), ('monthly', 32)) AS f(flag, n)),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
states AS (
    SELECT c.d, f.flag, u.user_id, any_value(u.first_day) = c.d AS is_new,
           coalesce(bool_or(a.day BETWEEN c.d - (f.n - 1) AND c.d), false) AS now,
           coalesce(bool_or(a.day BETWEEN c.d - f.n AND c.d - 1), false) AS before
    FROM calendar c CROSS JOIN flags f CROSS JOIN firsts u
    LEFT JOIN days a ON a.user_id = u.user_id AND a.day BETWEEN c.d - f.n AND c.d
    GROUP BY c.d, f.flag, u.user_id
)
SELECT d AS date, flag, count(*) FILTER (WHERE now) AS active_users,
       count(*) FILTER (WHERE is_new) AS new_users,
       count(*) FILTER (WHERE now AND NOT before AND NOT is_new) AS returned_users,
       count(*) FILTER (WHERE before AND NOT now) AS churned_users
FROM states GROUP BY d, flag
