SELECT dimension, key_value, count(DISTINCT member_id) AS member_count
FROM (
    SELECT 'device' AS dimension, device_id AS key_value, member_id FROM order_devices
    UNION ALL SELECT 'ip', ip, member_id FROM order_devices
    UNION ALL SELECT 'street', street, member_id FROM clean_orders WHERE is_online
)
WHERE key_value IS NOT NULL
GROUP BY ALL
