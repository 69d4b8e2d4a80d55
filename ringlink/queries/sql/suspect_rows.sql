SELECT DISTINCT member_id, o.recept_name, recept_phone, recept_address_detail, ip, device_id, r.register_time,
       ring_id, ring_size, if(ecp_ind = 0, '严重怀疑', '非常怀疑') AS suspicion
FROM detect_rings r JOIN clean_orders o USING (member_id) LEFT JOIN clean_members USING (member_id)
