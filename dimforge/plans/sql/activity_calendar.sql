-- Every snapshot user paired with every day of January 2023.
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
)
SELECT CAST(user_id AS VARCHAR) AS user_id, c AS calendar_date, active AS is_active,
       CAST(age AS INTEGER) AS age,
       CASE WHEN active THEN CAST(CAST(2 AS BIGINT) ** (31 - age) AS BIGINT) ELSE CAST(0 AS BIGINT) END AS bit_weight
FROM grid
