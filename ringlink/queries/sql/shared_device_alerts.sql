SELECT device_id, count(*) AS member_count, list(first_seen ORDER BY first_seen)[3] AS alert_time,
       max(last_seen) AS last_seen
FROM (
    SELECT device_id, member_id, min(event_time) AS first_seen, max(event_time) AS last_seen FROM sign_ins GROUP BY ALL
)
GROUP BY device_id
HAVING member_count > 2
