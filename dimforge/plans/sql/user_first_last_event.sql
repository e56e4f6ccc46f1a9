-- Per user (NULL as one group): first and last well-formed time, row count.
SELECT user_id,
       min(CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(event_time AS TIMESTAMP) END) AS first_event_time,
       max(CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(event_time AS TIMESTAMP) END) AS last_event_time,
       count(*) AS events
FROM web_events
GROUP BY user_id
