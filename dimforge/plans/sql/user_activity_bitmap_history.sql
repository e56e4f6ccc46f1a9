-- Per user and day from the first active day: bit 31 - k for each active day of age k in 0..31.
WITH counted AS (
    SELECT user_id, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
days AS (SELECT DISTINCT user_id, day FROM counted),
grid AS (
    SELECT user_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT user_id, min(day) AS f FROM days GROUP BY user_id),
         (SELECT max(day) AS l FROM days)
),
aged AS (
    SELECT g.user_id, g.date, g.date - d.day AS age
    FROM grid g LEFT JOIN days d ON d.user_id = g.user_id AND d.day BETWEEN g.date - 31 AND g.date
),
packed AS (
    SELECT user_id, date,
           CAST(coalesce(sum(CAST(2 AS BIGINT) ** (31 - age)), 0) AS BIGINT) AS active_bits,
           coalesce(bool_or(age = 0), false) AS dim_active_daily,
           coalesce(bool_or(age <= 6), false) AS dim_active_weekly,
           coalesce(bool_or(age <= 31), false) AS dim_active_monthly,
           CAST(count(age) AS INTEGER) AS active_days,
           CAST(coalesce(sum(age), 0) AS INTEGER) AS active_age_sum
    FROM aged GROUP BY user_id, date
)
SELECT date, CAST(user_id AS VARCHAR) AS user_id, active_bits, lpad(bin(active_bits), 32, '0') AS bit_string,
       dim_active_daily, dim_active_weekly, dim_active_monthly, active_days, active_age_sum
FROM packed
