-- Earliest and latest well-formed event time over all rows.
SELECT min(TRY_CAST(event_time AS TIMESTAMP)) AS min_event_time,
       max(TRY_CAST(event_time AS TIMESTAMP)) AS max_event_time
FROM web_events
WHERE regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
