-- Month-bounded bitmap: each active calendar day adds 2^(32 - age), low 32 bits kept.
WITH counted AS (
    SELECT user_id, TRY_CAST(event_time AS TIMESTAMP) AS ts,
           CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
      AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
),
users AS (
    SELECT user_id, list(DISTINCT day) AS dates, list(DISTINCT day ORDER BY day DESC) AS dates_desc
    FROM counted WHERE day <= DATE '2023-01-20' GROUP BY user_id
),
calendar AS (
    SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS c
),
grid AS (
    SELECT user_id, dates_desc, c, list_contains(dates, c) AS active,
           CASE WHEN list_contains(dates, c) THEN DATE '2023-01-20' - c ELSE 0 END AS age
    FROM users, calendar
),
summed AS (
    SELECT user_id,
           CAST(sum(CASE WHEN active THEN age ELSE 0 END) AS BIGINT) AS total_days_active,
           CAST(sum(CASE WHEN active THEN CAST(2 AS BIGINT) ** (32 - age) ELSE 0 END) AS BIGINT) % 4294967296 AS bits
    FROM grid GROUP BY user_id
)
SELECT CAST(user_id AS VARCHAR) AS user_id, total_days_active,
       lpad(bin(bits), 32, '0') AS total_active_bit,
       bits <> 0 AS dim_active_monthly,
       (bits & 4261412864) <> 0 AS dim_active_weekly,
       (bits & 2147483648) <> 0 AS dim_active_daily
FROM summed
