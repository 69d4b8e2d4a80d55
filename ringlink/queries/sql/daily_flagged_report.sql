SELECT f.member_id, f.ip, f.device_id, f.recept_name, recept_phone, recept_address_detail, f.register_time,
       ring_id, ring_size
FROM detect_rings r JOIN build_member_features f
  ON r.member_id = f.member_id AND r.recept_name = f.recept_name AND r.ip IS NOT DISTINCT FROM f.ip
 AND r.device_id IS NOT DISTINCT FROM f.device_id AND r.register_time IS NOT DISTINCT FROM f.register_time
WHERE ecp_ind = 0
