SELECT ring_id, ring_size, count(DISTINCT member_id) AS device_members, count(DISTINCT device_id) AS device_count,
       device_members ** 2 / (ring_size ** 2 * device_count) AS raw_device
FROM ring_orders
WHERE device_id IS NOT NULL
GROUP BY ring_id, ring_size
