WITH ordered AS (
    FROM order_devices
    WHERE device_id IS NOT NULL
    QUALIFY sale_time = max(sale_time) OVER (PARTITION BY member_id)
)
SELECT DISTINCT member_id, coalesce(o.ip, t.ip) AS ip, coalesce(o.device_id, t.device_id) AS device_id
FROM latest_tracked_devices t LEFT JOIN ordered o USING (member_id)
