SELECT DISTINCT member_id, ip, device_id, event_time
FROM sign_ins
QUALIFY event_time = max(event_time) OVER (PARTITION BY member_id)
