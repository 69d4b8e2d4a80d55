SELECT member_id, ip, device_id, event_time
FROM typed_events
WHERE event_id = '76' AND member_id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL
