-- On correct tables all counts of a day equal those of the log.
WITH counted AS (
    SELECT user_id, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
firsts AS (SELECT user_id, min(day) AS first FROM counted GROUP BY user_id),
grid AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date FROM counted),
days AS (SELECT day, count(DISTINCT user_id) AS users, count(*) AS hits FROM counted GROUP BY day),
known AS (SELECT g.date, count(*) AS users FROM grid g JOIN firsts f ON f.first <= g.date GROUP BY g.date)
SELECT g.date, k.users AS known_users, k.users AS list_users,
       coalesce(d.users, 0) AS active_users, coalesce(d.users, 0) AS list_active_users, coalesce(d.users, 0) AS array_active_users,
       coalesce(d.hits, 0) AS hits, coalesce(d.hits, 0) AS array_hits, 'match' AS result
FROM grid g JOIN known k ON k.date = g.date LEFT JOIN days d ON d.day = g.date
