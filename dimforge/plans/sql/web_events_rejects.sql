-- Rows the activity models cannot use, with the reason.
SELECT * FROM (
    SELECT url, referrer, user_id, device_id, host, event_time,
           CASE WHEN event_time IS NULL
                  OR NOT regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                  OR TRY_CAST(event_time AS TIMESTAMP) IS NULL THEN 'bad_time'
                WHEN user_id IS NULL THEN 'no_user' END AS reason
    FROM web_events
) WHERE reason IS NOT NULL
