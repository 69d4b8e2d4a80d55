SELECT ring_id, ring_size, score, member_id, ip, device_id, recept_name, recept_phone, recept_address_detail, street,
       b.* EXCLUDE (member_id)
FROM ring_members
JOIN member_identities USING (member_id)
JOIN member_behaviour b USING (member_id)
LEFT JOIN ring_scores USING (ring_id, ring_size)
