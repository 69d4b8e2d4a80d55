SELECT DISTINCT ring_id, ring_size, member_id, device_id, register_time, acquire_time,
       sale_time, need_money, ticket_money
FROM similarity_rings
JOIN (SELECT DISTINCT member_id, device_id FROM member_identities) USING (member_id)
JOIN (FROM clean_orders WHERE is_valid) USING (member_id)
LEFT JOIN (FROM typed_coupons WHERE acquire_time IS NOT NULL) USING (member_id)
LEFT JOIN clean_members USING (member_id)
