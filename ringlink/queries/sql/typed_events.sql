SELECT member_id, event_id,
       nullif(regexp_replace(COLUMNS('^(ip|device_id)$'), '^( *|999999)$', ''), ''),
       try_strptime(regexp_extract(event_time, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)(\.\d+)?$', 1),
                    '%Y-%m-%d %H:%M:%S') AS event_time
FROM tracking_events
