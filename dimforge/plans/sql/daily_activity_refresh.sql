-- The refreshed day's bitmap: bit 31 - k for each active day of age k from the last day.
WITH counted AS (
    SELECT user_id, TRY_CAST(event_time AS TIMESTAMP) AS ts,
           CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
aged AS (
    SELECT DISTINCT user_id, (SELECT max(day) FROM counted) - day AS age FROM counted WHERE day <= (SELECT max(day) FROM counted)
),
packed AS (
    SELECT user_id,
           CAST(sum(CASE WHEN age BETWEEN 0 AND 31 THEN CAST(2 AS BIGINT) ** (31 - age) ELSE 0 END) AS BIGINT) AS active_bits,
           bool_or(age = 0) AS dim_active_daily,
           bool_or(age BETWEEN 0 AND 6) AS dim_active_weekly,
           bool_or(age BETWEEN 0 AND 31) AS dim_active_monthly,
           CAST(count(*) FILTER (WHERE age BETWEEN 0 AND 31) AS INTEGER) AS active_days,
           CAST(coalesce(sum(age) FILTER (WHERE age BETWEEN 0 AND 31), 0) AS INTEGER) AS active_age_sum
    FROM aged GROUP BY user_id
)
SELECT CAST(user_id AS VARCHAR) AS user_id, active_bits, lpad(bin(active_bits), 32, '0') AS bit_string,
       dim_active_daily, dim_active_weekly, dim_active_monthly, active_days, active_age_sum
FROM packed
