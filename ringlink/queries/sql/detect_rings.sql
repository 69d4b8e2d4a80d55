SELECT ring_id, ring_size, score, member_id, register_time, device_id, ip, recept_name,
       count(DISTINCT order_no) AS order_count,
       register_score, device_score, sale_time_score, paid_score, discount_score
FROM ring_orders LEFT JOIN ring_scores USING (ring_id, ring_size)
GROUP BY ALL
