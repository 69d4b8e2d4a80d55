SELECT ring_id, ring_size, if(device_id IS NULL, 'name', 'device') AS dimension,
       coalesce(device_id, recept_name) AS key_value, count(DISTINCT member_id) AS member_count
FROM detect_rings ANTI JOIN member_whitelist USING (member_id)
GROUP BY ALL
